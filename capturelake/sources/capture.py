"""Capture archive sources.

An archive is read either from its Avro files (the broker's capture output, listed recursively
below a root) or from a table that already holds the capture records with their file path in
``capture_file``. Both give the same columns: ``capture_file`` (path below the root),
``SequenceNumber``, ``Offset``, ``EnqueuedTimeUtc`` and ``Body``; producer ``Properties`` are
dropped.

Slices select by directory. On files, the slice becomes a glob, so only the slice's files are
listed and read. On a table, it becomes a filter on ``capture_file``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions import paths

CAPTURE_COLUMNS = ("capture_file", "SequenceNumber", "Offset", "EnqueuedTimeUtc", "Body")

#: Partition, year, month, day, hour, minute and the file itself.
FILE_PATH_PARTS = 7

# Avro names to try, in order: the short name on clusters that register it, then the class
# name of the built-in reader, then the legacy name.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat", "com.databricks.spark.avro")


def avro_format(spark: SparkSession) -> str:
    """First Avro format name this session can resolve."""
    cached = getattr(spark, "_capturelake_avro", None)
    if cached:
        return cached
    jvm_lookup = spark._jvm.org.apache.spark.sql.execution.datasources.DataSource
    for name in AVRO_FORMATS:
        try:
            jvm_lookup.lookupDataSource(name, spark._jsparkSession.sessionState().conf())
        except Exception:
            continue
        spark._capturelake_avro = name
        return name
    raise RuntimeError("no Avro data source is available in this Spark installation")


def read_capture_table(spark: SparkSession, path: str) -> DataFrame:
    """Capture records held in a Parquet table with a ``capture_file`` column."""
    return spark.read.parquet(path).select(*CAPTURE_COLUMNS)


def scan_avro(spark: SparkSession, root: str, pattern: str | None = None, fields: tuple[str, ...] = CAPTURE_COLUMNS[1:]) -> DataFrame:
    """Read Avro capture files at any depth below ``root``, or below its folders that match ``pattern``.

    ``capture_file`` is each record's file path relative to the root; ``fields`` may be ``("*",)``.
    """
    root = root.rstrip("/")
    df = spark.read.format(avro_format(spark)).option("recursiveFileLookup", "true").load(root if pattern is None else f"{root}/{pattern}")
    jpath = spark._jvm.org.apache.hadoop.fs.Path(root)
    qualified = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(jpath).toUri().getPath()
    # The file path column is a URI; keep what follows the root's path.
    rel = F.substring_index(F.col("_metadata.file_path"), qualified.rstrip("/") + "/", -1)
    return df.select(rel.alias("capture_file"), *fields)


def _existing_root(spark: SparkSession, root: str):
    """The file system of an archive; a missing root is an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"capture archive root {root} does not exist")
    return fs


def months_of_files(spark: SparkSession, root: str) -> list:
    """First days of the months whose folders exist in an archive, earliest first; no file is read."""
    fs = _existing_root(spark, root)
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/[0-9][0-9][0-9][0-9]/[0-9][0-9]")
    found = {(s.getPath().getParent().getName(), s.getPath().getName()) for s in fs.globStatus(pattern) or []}
    return sorted(_dt.datetime(int(year), int(month), 1) for year, month in found)


def slice_files(spark: SparkSession, root: str, slice_time: str, depth: str) -> DataFrame:
    """Records of one slice of an Avro archive, listing only the slice's directories.

    A slice whose directories hold no file is empty; a missing root is an error.
    """
    pattern = paths.slice_glob(slice_time, depth)
    fs = _existing_root(spark, root)
    matches = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{pattern}"))
    if matches is None or len(matches) == 0:
        return empty_capture(spark)
    # Spark lists a few folders much faster than it looks up every file by its own path.
    folders = f"*/{paths.slice_prefix(slice_time, depth).rstrip('/')}"
    return scan_avro(spark, root, folders).where(F.size(F.split("capture_file", "/")) == FILE_PATH_PARTS)


def slice_rows(df: DataFrame, slice_time: str, depth: str) -> DataFrame:
    """Rows of a capture table whose file lies in the slice (by directory only)."""
    return df.filter(paths.in_slice("capture_file", slice_time, depth))


def empty_capture(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [], "capture_file string, SequenceNumber bigint, Offset string, EnqueuedTimeUtc string, Body binary")


def hours_present(df: DataFrame) -> list:
    """Hour directories present in a capture table, earliest first (a short list per archive)."""
    rows = (df.select(paths.slice_hour("capture_file").alias("h")).where("h IS NOT NULL")
            .distinct().orderBy("h").collect())
    return [r["h"] for r in rows]


def days_present(df: DataFrame) -> list:
    rows = (df.select(F.to_date(paths.slice_hour("capture_file")).alias("d")).where("d IS NOT NULL")
            .distinct().orderBy("d").collect())
    return [r["d"] for r in rows]
