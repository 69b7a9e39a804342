"""Column helpers for strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"


def trimmed(text: Column | str) -> Column:
    """``text`` without blanks, tabs and line breaks at either end."""
    return F.btrim(text, F.lit(WHITE_SPACE))
