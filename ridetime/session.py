"""Session helpers: shared work folders, path checks and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "ridetime-work"
NAMESPACE_CONF = "spark.ridetime.namespace"


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder for intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without
    that setting gets a private folder, so that tests run anywhere.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = sc._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        # the setting cannot change on a running session; the context's checkpoint
        # folder can, and later calls read it back from there
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridetime-"))
        root = sc._jsc.sc().getCheckpointDir().get()
    elif sc._jsc.sc().getCheckpointDir().isEmpty():
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    work = root.rstrip("/") + "/" + WORK_SUBDIR
    # an optional namespace keeps the artifacts of separate runs (or teams) apart
    namespace = spark.conf.get(NAMESPACE_CONF, "")
    return f"{work}/{namespace}" if namespace else work


def fresh_dir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder under the shared work folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def keyed_dir(spark: SparkSession, prefix: str, *parts) -> str:
    """A stable folder for an artifact derived from ``parts`` (inputs and settings)."""
    key = hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{prefix}-{key}"


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The Parquet files of a table in name order: the path itself, or every visible one below a folder."""
    fs, root = _fs_path(spark, path)
    base = str(fs.makeQualified(root))
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = str(files.next().getPath())
        hidden = any(part.startswith(("_", ".")) for part in f[len(base):].split("/"))
        if f.endswith(".parquet") and not hidden:
            found.append(f)
    return sorted(found)


def stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter under which a file stream finds a table stored as one file or as a folder."""
    fs, jpath = _fs_path(spark, path)
    if fs.getFileStatus(jpath).isDirectory():
        return path, None
    return os.path.dirname(path), os.path.basename(path)


def files_version(spark: SparkSession, path: str) -> str:
    """Path, length and modification time of every file at or below ``path``."""
    fs, root = _fs_path(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def table_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """The version of every file of the named tables.

    As part of an artifact's key it makes new, changed and withdrawn files
    lead to a new artifact.
    """
    return "\n".join(sorted("\n".join(files_version(spark, table_path(data_dir, name)) for name in names).split("\n")))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the cluster file system."""
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (it left a ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast for ``df`` only after counting it within ``max_rows``.

    The count reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unhinted, so the planner falls back to a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED_FLAG = "spark.ridetime.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``ridetime`` importable by Python workers (``addPyFile`` of a zip, once per session).

    Clusters that install the package on every executor can skip this; it is
    harmless there because the zip holds the same code.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, None) == "1" or getattr(sc, "_ridetime_shipped", False):
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="ridetime-pkg-")
    zpath = os.path.join(out_dir, "ridetime.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg_dir):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(zpath)
    sc._ridetime_shipped = True


def broadcast_small_result(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a small derived table (an aggregate, a few rows per group) after counting it.

    The table is cached before the count, so the plan behind it runs once and
    the join reads the cached rows; without the hint the large side of the
    join would be shuffled before the planner could see how small this side is.
    Above the bound the table is released and returned unhinted.
    """
    cached = df.persist()
    if cached.count() <= max_rows:
        return F.broadcast(cached)
    cached.unpersist()
    return df
