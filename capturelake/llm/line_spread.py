"""Removing cross-site boilerplate lines by the spread of each line over sites.

Every line hash gets a HyperLogLog sketch of its sites, merged by ordinary partial aggregation. Lines whose estimated number of sites is clearly over the
limit are boilerplate; lines near it are counted exactly. Copies of one document carry all its lines
from site to site, so a line must also stand in as many unlike documents. All steps are DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import by_key, keyed, lines_of_unlike_documents, read_table, row_key, saved

MIN_SITES = 8
SKETCH_LG_BUCKETS = 10
#: Estimates within this share of the limit are replaced by exact counts; over four standard errors.
NEAR = 0.15


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case without outer spaces; null for blank lines."""
    plain = F.lower(F.trim(line))
    return F.when(plain != "", F.xxhash64(plain))


def spread_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes ``line`` found on at least ``min_sites`` sites and in as many unlike documents.

    ``docs`` has the ``site`` of each document and its distinct line hashes as array ``own``.
    """
    lines = docs.select("site", F.explode("own").alias("line"))
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LG_BUCKETS)))
    wide = saved(lines.groupBy("line").agg(sites.alias("sites")).where(F.col("sites") >= min_sites * (1 - NEAR))
                 .select("line", (F.col("sites") > min_sites * (1 + NEAR)).alias("clear")))
    exact = lines.join(by_key(wide.where("not clear")), "line").groupBy("line", "site").agg(F.count("*")) \
        .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites)
    spread = wide.where("clear").select("line").unionByName(exact.select("line"))
    return lines_of_unlike_documents(docs, min_sites).join(spread, "line")


def without_spread_lines(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``row`` (the whole document, boilerplate removed from its ``text``) and ``removed``, the number of lines taken out.

    Null texts stay null and null sites count as one; a document of boilerplate alone keeps an empty
    text. Equal rows are treated alike, and no documents give no rows.
    """
    hashes = F.array_distinct(F.filter(F.transform(F.split("text", "\n", -1), line_hash), lambda h: h.isNotNull()))
    lines = saved(docs.select(row_key(site).alias("key"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                              hashes.alias("own")))
    found = lines.select("key", F.explode("own").alias("line")).join(by_key(spread_lines(lines, min_sites)), "line") \
        .groupBy("key").agg(F.collect_set("line").alias("boilerplate"))
    parts = F.split("row.text", "\n", -1)
    stay = F.filter(parts, lambda line: ~F.coalesce(F.array_contains("boilerplate", line_hash(line)), F.lit(False)))
    joined = keyed(docs, site).join(found, "key", "left").withColumn("stay", F.when(F.col("boilerplate").isNotNull(), stay))
    text = F.when(F.col("stay").isNull(), F.col("row.text")).otherwise(F.array_join("stay", "\n"))
    return joined.select(F.col("row").withField("text", text).alias("row"),
                         F.coalesce(F.size(parts) - F.size("stay"), F.lit(0)).alias("removed"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document of ``documents`` without lines that many sites share, and how many lines went."""
    return without_spread_lines(read_table(spark, tables_dir, "documents")).select(
        "row.doc_id", F.col("removed").alias("removed_lines"), "row.text")
