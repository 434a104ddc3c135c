"""Splitting a corpus into shards of near-equal bytes by sampled, size-weighted splitters.

Records are ordered by a key that puts equal texts side by side and spreads them by document id.
A sample that takes each record with a chance in proportion to its size gives the quantile
boundaries of many narrow ranges. Ranges that turn out overfull are subdivided by a hash of the
document id. The exact bytes of each range, summed up in range order, then say where every record
stands in the whole corpus, and so which shard it belongs to: a shard misses its fair size by one
record at most. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, saved

SHARDS = 40
RANGES_PER_SHARD = 16
#: Bound on the expected number of sampled keys, whatever the size of the corpus.
SAMPLED_KEYS = 50_000
ROW_OVERHEAD = 16


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD


def order_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Equal texts (null: empty) share the upper 40 bits; the lower 24 spread them by document id."""
    low = F.lit(0xFFFFFF).cast("long")
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.xxhash64(doc_id).bitwiseAND(low))


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (its place there, without gaps) to records.

    ``records`` has columns ``doc_id``, ``size`` (positive) and ``order_key``; other columns pass
    through unless their name starts with ``_``. Null ids and repeated rows count like any others;
    no records give no rows.
    """
    total = records.agg(F.sum("size")).first()[0] or 0
    chance = F.col("size") * (SAMPLED_KEYS / max(total, 1))
    drawn = F.pmod(F.xxhash64("order_key", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30) < chance
    ranges = shards * RANGES_PER_SHARD
    quantiles = [i / ranges for i in range(1, ranges)]
    cuts = records.where(drawn).agg(F.percentile_approx("order_key", quantiles, 10 * ranges)).first()[0] or []
    splitters = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]).cast("array<bigint>")
    ranged = records.withColumn("_range", F.size(F.filter(splitters, lambda c: c <= F.col("order_key"))))

    fair = total / ranges
    full = ranged.groupBy("_range").agg(F.sum("size").alias("s")).where(F.col("s") > 2 * fair).collect()
    parts = F.create_map(*[F.lit(x) for r in full for x in (r["_range"], int(r["s"] / fair) + 1)]) if full else None
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.coalesce(parts[F.col("_range")], F.lit(1))) \
        if full else F.lit(0).cast("long")
    split = ranged.withColumn("_part", part)

    # At most a few rows per range: the ranges are a parameter, so this table does not grow with the corpus.
    before = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy("_range", "_part").agg(F.sum("size").alias("s"), F.count("*").alias("n")).select(
        "_range", "_part", F.coalesce(F.sum("s").over(before), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows"))
    inside = Window.partitionBy("_range", "_part").orderBy("order_key", "doc_id", "size")
    placed = (split.withColumn("_upto", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_row", F.row_number().over(inside))
              .join(F.broadcast(starts), ["_range", "_part"])
              .withColumn("_middle", F.col("_bytes") + F.col("_upto") - F.col("size") / 2)
              .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("_middle") * shards / max(total, 1))).cast("int"))
              .withColumn("_row", F.col("_row") + F.col("_rows")))
    placed = saved(placed.select(*records.columns, "shard", "_row"))
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")
            .select(*records.columns, "shard", (F.col("_row") - F.col("_first")).cast("long").alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Writes whole documents below ``path``, one folder per shard, in the order of their slots."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", record_size().alias("size"), order_key().alias("order_key"))
    placed = assign_shards(rows, shards).select("shard", "slot", "row.*")
    placed.repartitionByRange(4 * shards, "shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of ``documents`` goes when the corpus is split into 40 shards of near-equal bytes."""
    records = saved(read_table(spark, tables_dir, "documents").select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        order_key().alias("order_key")))
    return assign_shards(records).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
