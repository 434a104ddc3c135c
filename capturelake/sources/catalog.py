"""The feed catalog: which source tables land where, with which columns.

A catalog lists feeds in order. Each names a source table (matched to a message's
``schema_table`` ignoring case), a target change-log table, its columns in order, and whether
business-date moves are tracked; the first column flagged ``isBusinessDate`` is then the business
date. It is read from the JSON file the job is configured with, or from a table with one row per
feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CATALOG_COLUMNS = ("feed_pos", "sourceTableName", "targetSourceImageTable",
                   "isBusinessDateUpdatePossible", "schema")
# Problems that make a change-log run wrong rather than merely surprising.
STOPPING_PROBLEMS = ("no_business_date", "empty_schema")


@dataclass(frozen=True)
class Feed:
    feed_pos: int
    source_table: str
    target_table: str
    columns: tuple[str, ...]
    business_date: str | None


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalog file ``{"feedList": [{"feed": {...}}, ...]}`` as one row per feed, in file order."""
    raw = spark.read.option("multiLine", True).json(path)
    feeds = raw.select(F.posexplode("feedList").alias("feed_pos", "f"))
    return feeds.select(
        F.col("feed_pos").cast("bigint").alias("feed_pos"),
        F.col("f.feed.sourceTableName").alias("sourceTableName"),
        F.col("f.feed.targetSourceImageTable").alias("targetSourceImageTable"),
        F.col("f.feed.isBusinessDateUpdatePossible").cast("boolean").alias("isBusinessDateUpdatePossible"),
        F.transform("f.feed.schema", lambda c: F.struct(
            c["columnName"].alias("columnName"),
            F.coalesce(c["isBusinessDate"].cast("boolean"), F.lit(False)).alias("isBusinessDate"))
        ).alias("schema"))


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CATALOG_COLUMNS)


def catalog_columns(catalog: DataFrame) -> DataFrame:
    """One row per feed column with its position and whether it is the feed's business date."""
    cols = catalog.select("feed_pos", "sourceTableName", "targetSourceImageTable",
                          "isBusinessDateUpdatePossible",
                          F.posexplode("schema").alias("column_pos", "c"))
    first_flag = F.min(F.when(F.col("c.isBusinessDate"), F.col("column_pos"))).over(
        Window.partitionBy("feed_pos"))
    return cols.select(
        "feed_pos", F.col("column_pos").cast("int").alias("column_pos"), "sourceTableName",
        "targetSourceImageTable", F.col("c.columnName").alias("columnName"),
        F.col("c.isBusinessDate").alias("isBusinessDate"),
        (F.col("isBusinessDateUpdatePossible") & (F.col("column_pos") == first_flag))
        .alias("business_date"))


def feed_table(catalog: DataFrame) -> DataFrame:
    """Per feed: columns as an ordered array and the effective business-date column (or NULL)."""
    bd = F.filter("schema", lambda c: F.coalesce(c["isBusinessDate"], F.lit(False)))
    return catalog.select(
        "feed_pos", "sourceTableName", "targetSourceImageTable",
        F.transform("schema", lambda c: c["columnName"]).alias("columns"),
        F.when(F.col("isBusinessDateUpdatePossible"), F.try_element_at(bd, F.lit(1))["columnName"])
        .alias("business_date"))


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Every problem that would make routing or date handling ambiguous or wrong.

    ``duplicate_source``: an earlier feed has the same source (ignoring case and spaces) and
    wins. ``no_business_date`` and ``several_business_dates``: date tracking is on with no, or
    more than one, flagged column. ``flag_ignored``: a column is flagged but tracking is off.
    ``empty_schema``: no columns. ``duplicate_column``: two column names equal ignoring case.
    """
    norm = F.upper(F.trim("sourceTableName"))
    earlier = F.min("feed_pos").over(Window.partitionBy(norm))
    flags = F.size(F.filter("schema", lambda c: F.coalesce(c["isBusinessDate"], F.lit(False))))
    names = F.transform("schema", lambda c: F.lower(c["columnName"]))
    on = F.col("isBusinessDateUpdatePossible")
    checks = catalog.select(
        "feed_pos",
        F.array(
            F.when(F.col("feed_pos") > earlier, F.lit("duplicate_source")),
            F.when(on & (flags == 0), F.lit("no_business_date")),
            F.when(on & (flags > 1), F.lit("several_business_dates")),
            F.when(~on & (flags > 0), F.lit("flag_ignored")),
            F.when(F.coalesce(F.size("schema"), F.lit(0)) <= 0, F.lit("empty_schema")),
            F.when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate_column")),
        ).alias("problems"))
    return checks.select("feed_pos", F.explode("problems").alias("problem")).where("problem IS NOT NULL")


def check_catalog(catalog: DataFrame) -> list[tuple[int, str]]:
    """Raise ``ValueError`` on a stopping problem; return the warnings (a short list)."""
    found = [(r["feed_pos"], r["problem"]) for r in validate_catalog(catalog).collect()]
    stopping = [f for f in found if f[1] in STOPPING_PROBLEMS]
    if stopping:
        raise ValueError(f"feed catalog cannot be used: {stopping}")
    shared = routing_table(catalog).groupBy(F.lower("targetSourceImageTable").alias("target")).count().where("count > 1").collect()
    if shared:
        raise ValueError(f"several feeds write to one target: {sorted(r['target'] for r in shared)}")
    return [f for f in found if f[1] not in STOPPING_PROBLEMS]


def load_feeds(catalog: DataFrame) -> list[Feed]:
    """The catalog as plain values on the driver (a catalog holds a handful of feeds)."""
    rows = feed_table(catalog).orderBy("feed_pos").collect()
    return [Feed(int(r["feed_pos"]), r["sourceTableName"], r["targetSourceImageTable"],
                 tuple(r["columns"] or ()), r["business_date"]) for r in rows]


def routing_table(catalog: DataFrame) -> DataFrame:
    """Feeds keyed by lower-cased source name; of two feeds for one name the first wins."""
    feeds = feed_table(catalog)
    key = F.lower("sourceTableName")
    return (feeds.groupBy(key.alias("route_key"))
            .agg(F.min_by(F.struct(*[F.col(c) for c in feeds.columns]), F.col("feed_pos")).alias("f"))
            .select("route_key", "f.*"))
