"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import duckdb

TABLES = ("taxi_trips", "trips_reissued", "trip_forecasts", "score_requests", "epoch_log", "zone_shapes")


def request_instance() -> dict:
    """The first instance of the first well-formed request in the small test tables."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "score_requests.parquet")
    for (body,) in duckdb.execute("SELECT body FROM read_parquet(?) ORDER BY request_id, received_at", [path]).fetchall():
        try:
            first = json.loads(body)["instances"][0]
        except (ValueError, IndexError):
            continue
        if len(first) == 12 and all(len(v) == 1 and not isinstance(v[0], str) for v in first.values()):
            return first
    raise LookupError("no well-formed request")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> int:
    """Assert the Spark result and the SQL result hold the same rows (order-free, float tolerance)."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from SQL"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"row differs:\n spark {g}\n sql   {e}"
    return len(got)
