"""Loading the archive tables of one folder and the parsed views every report starts from.

A tables folder holds ``cdc_capture``, ``web_capture`` and ``feed_catalog`` as Parquet. Reports
take the session and the folder; they return lazy DataFrames and leave actions to the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.operators import cdc, events
from capturelake.session import ensure_utc, table_path
from capturelake.sources import capture, catalog

ARCHIVES = ("cdc", "web")


def cdc_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return capture.read_capture_table(spark, table_path(tables_dir, "cdc_capture"))


def web_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return capture.read_capture_table(spark, table_path(tables_dir, "web_capture"))


def both_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both archives with an ``archive`` column ('cdc' or 'web')."""
    return (cdc_capture(spark, tables_dir).withColumn("archive", F.lit("cdc"))
            .unionByName(web_capture(spark, tables_dir).withColumn("archive", F.lit("web"))))


def feed_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.read_catalog_table(spark, table_path(tables_dir, "feed_catalog"))


def envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.parse_envelope(cdc_capture(spark, tables_dir))


def data_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.data_messages(envelope(spark, tables_dir))


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data messages, each change once, with ``source_table`` and ``commit_time``."""
    from capturelake.functions.paths import commit_time
    return (cdc.distinct_changes(data_messages(spark, tables_dir))
            .withColumn("source_table", cdc.source_table())
            .withColumn("commit_time", commit_time("msg_timestamp")))


def feed_messages(spark: SparkSession, tables_dir: str, feed_pos: int) -> tuple[DataFrame, catalog.Feed]:
    """Data messages of one feed's source table (ignoring case), with the feed attached."""
    cat = feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    routes = catalog.routing_table(cat.filter(F.col("feed_pos") == feed_pos))
    return cdc.route(data_messages(spark, tables_dir), routes), feed


def web_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.parse_events(web_capture(spark, tables_dir))


def web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed JSON-object events, repeats included."""
    return events.typed_events(web_parsed(spark, tables_dir))


def distinct_web_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with a string event_uuid, each once."""
    return events.distinct_events(web_events(spark, tables_dir))
