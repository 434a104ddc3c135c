"""Compacting a capture archive: few large Avro files per partition and hour instead of many small ones.

The broker writes a file per partition and capture window, however little arrived. Compaction writes the archive
anew below another root and leaves the old one as it is. Every record stays below its own
``<partition>/yyyy/MM/dd/HH`` folder with one folder between the hour and the file, so slice jobs read the same
records by the same paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions import paths
from capturelake.session import checkpoint_root, ensure_utc, work_dir
from capturelake.sources import capture

#: Bodies that one compacted file holds at most, about.
FILE_BYTES = 128 << 20
#: Files in one folder below the hour; the names stay two digits each, like the minutes and seconds of capture files.
FILES_PER_FOLDER = 60


def hour_folder(path: str = "capture_file") -> Column:
    """The folder two levels above a capture file: its partition and hour."""
    return F.regexp_extract(path, "^(.*)/[^/]+/[^/]+$", 1)


def record_digest(records: DataFrame) -> Column:
    """SHA-256 over all fields of a record but its file; NULL and empty values differ, the order of entries in maps does not count."""
    plain = [F.array_sort(F.map_entries(c)).alias(c) if kind.startswith("map") else F.col(c)
             for c, kind in records.dtypes if c != "capture_file"]
    return F.sha2(F.to_json(F.struct(*plain), {"ignoreNullFields": "false"}), 256)


def hourly_files(records: DataFrame, suffix: str) -> DataFrame:
    """Records, files and bytes of bodies per hour folder."""
    files = records.groupBy(hour_folder().alias("folder"), "capture_file").agg(
        F.count("*").alias("records"), F.sum(F.coalesce(F.octet_length("Body"), F.lit(0))).alias("bytes"))
    return files.groupBy("folder").agg(F.sum("records").alias(f"records_{suffix}"), F.count("*").alias(f"files_{suffix}"),
                                       F.sum("bytes").alias(f"bytes_{suffix}"))


def differing_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """``folder`` and ``digest`` of records that two archives do not hold equally often in the same hour folder."""
    def counted(df: DataFrame, sign: int) -> DataFrame:
        return df.select(hour_folder().alias("folder"), record_digest(df).alias("digest"), F.lit(sign).alias("n"))

    return counted(before, 1).unionByName(counted(after, -1)).groupBy("folder", "digest").agg(F.sum("n").alias("n")).where("n <> 0")


def _place_files(spark: SparkSession, stage: str, target: str) -> None:
    """Move the files written below ``stage`` to where slice jobs look for them; one move per compacted file."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(stage).getFileSystem(spark._jsc.hadoopConfiguration())
    unescape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    made = set()
    for status in fs.globStatus(path(f"{stage}/folder=*/number=*/*.avro")) or []:
        number = status.getPath().getParent()
        hour = unescape(number.getParent().getName().removeprefix("folder="))
        first, second = divmod(int(number.getName().removeprefix("number=")), FILES_PER_FOLDER)
        folder = f"{target}/{hour}/{first:02d}"
        if folder not in made:
            fs.mkdirs(path(folder))
            made.add(folder)
        if not fs.rename(status.getPath(), path(f"{folder}/{second:02d}.avro")):
            raise RuntimeError(f"could not place a compacted file in {folder}")


def compact_archive(spark: SparkSession, source: str, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write an archive of Avro capture files anew below ``target``, a new folder; return what each hour held and holds.

    An hour gets one file per ``file_bytes`` of bodies, and never more files than before. Records are compared
    with those of the old archive, and any difference is an error. Columns: ``partition_id, slice_start, records,
    files_before, files_after``.
    """
    ensure_utc(spark)
    checkpoint_root(spark)
    old = capture.scan_avro(spark, source, fields=("*",))
    before = hourly_files(old, "before").checkpoint()
    wanted = F.least("files_before", F.greatest(F.lit(1), F.ceil(F.col("bytes_before") / file_bytes)))
    split = before.select("folder", wanted.alias("wanted")).where("wanted > 1")
    # One row per hour with over ``file_bytes`` of bodies: far fewer than the archive has files.
    numbered = old.withColumn("folder", hour_folder()).join(F.broadcast(split), "folder", "left").withColumn(
        "number", F.coalesce(F.pmod(F.xxhash64("capture_file", "SequenceNumber"), "wanted"), F.lit(0)))
    stage = work_dir(spark, "compaction")
    numbered.drop("capture_file", "wanted").repartition("folder", "number").write.format(capture.avro_format(spark)) \
        .option("maxRecordsPerFile", 0).partitionBy("folder", "number").save(stage)
    _place_files(spark, stage, target.rstrip("/"))
    new = capture.scan_avro(spark, target, fields=("*",))
    if not differing_records(old, new).isEmpty():
        raise RuntimeError(f"the records below {target} are not those below {source}")
    start = F.concat("folder", F.lit("/00/00.avro"))
    return before.join(hourly_files(new, "after"), "folder").select(
        paths.partition_id("folder").alias("partition_id"), paths.slice_hour(start).alias("slice_start"),
        F.col("records_before").alias("records"), "files_before", "files_after")
