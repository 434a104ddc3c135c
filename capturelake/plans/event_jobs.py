"""The event job: flatten slices of the clickstream archive into the wide event table.

A slice run skips all writes when the slice holds no record, sets aside bodies that are not JSON
objects, refuses a key list whose cleaned names collide, and writes the flattened rows into the
event table by column name; the table is created before the first slice is written. Each
slice lands in its own ``load_slice`` partition and is written by overwriting that partition, so
a restart after a stop, even one after some files were committed, leaves the slice's rows exactly
once; finished slices are recorded and skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions import jsonvalues as jv
from capturelake.operators import decode, events
from capturelake.plans import common
from capturelake.plans.cdc_jobs import LOAD_SLICE, slice_id
from capturelake.session import ensure_utc, work_dir
from capturelake.sinks.ledger import Ledger
from capturelake.sinks.tables import TableSink
from capturelake.sources import capture

EVENT_TABLE = "web.page_events"


def run_event_slice(spark: SparkSession, records: DataFrame, slice_time: str, depth: str, sink: TableSink,
                    work: str, table: str = EVENT_TABLE, ledger: Ledger | None = None,
                    keys: tuple[str, ...] = events.EVENT_KEYS, marker: str = jv.EVENT_MARKER,
                    before_commit: Callable[[DataFrame], DataFrame] | None = None) -> dict:
    """Flatten one slice's records into the event table; return counts of what happened."""
    ensure_utc(spark)
    sid = slice_id(slice_time, depth)
    events.event_columns(keys)
    if ledger is not None and ledger.is_done("events", sid):
        return {"slice": sid, "skipped": "finished"}
    if records.isEmpty():
        return {"slice": sid, "skipped": "empty"}
    parsed = events.parse_events(records, keys)
    events.quarantine(parsed).withColumn(LOAD_SLICE, F.lit(sid)).write.mode("overwrite") \
        .parquet(f"{work}/quarantine/{sid}-{uuid.uuid4().hex[:8]}")
    rows = events.wide_rows(parsed, keys, marker).withColumn(LOAD_SLICE, F.lit(sid))
    if before_commit is not None:
        rows = before_commit(rows)
    sink.ensure(table, events.event_columns(keys), (LOAD_SLICE,))
    sink.replace_partitions(rows.select(*sink.columns(table)), table)
    if ledger is not None:
        ledger.mark_done("events", sid)
    return {"slice": sid, "skipped": None}


def empty_event_rows(spark: SparkSession) -> DataFrame:
    """An event table with no rows, for slices that wrote nothing."""
    return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in events.event_columns()))


def table_rows(sink: TableSink, table: str = EVENT_TABLE) -> DataFrame:
    return sink.read(table).drop(LOAD_SLICE)


def _parts(spark: SparkSession, purpose: str):
    root = work_dir(spark, purpose)
    return root, TableSink(spark, f"{root}/warehouse", "_" + root.rsplit("-", 1)[-1])


def event_slice_to_wide_table(spark: SparkSession, tables_dir: str, slice_time: str = "2024-01-01 10:00:00",
                              depth: str = "hour") -> DataFrame:
    """Run the event job for one slice into a fresh event table; return the table's rows."""
    root, sink = _parts(spark, "event-slice")
    records = capture.slice_rows(common.web_capture(spark, tables_dir), slice_time, depth)
    run_event_slice(spark, records, slice_time, depth, sink, f"{root}/work", ledger=Ledger(spark, f"{root}/ledger"))
    if not sink.exists(EVENT_TABLE):
        return empty_event_rows(spark)
    return table_rows(sink)


def sink_create_or_append(spark: SparkSession, tables_dir: str, first: str = "2024-01-01 10:00:00",
                          second: str = "2024-01-01 11:00:00") -> DataFrame:
    """The event table created by one hour slice, with the next hour appended by column name."""
    root, sink = _parts(spark, "event-create-append")
    web = common.web_capture(spark, tables_dir)
    run_event_slice(spark, capture.slice_rows(web, first, "hour"), first, "hour", sink, f"{root}/work")
    reorder = (lambda df: df.select(*reversed(df.columns)))
    run_event_slice(spark, capture.slice_rows(web, second, "hour"), second, "hour", sink, f"{root}/work",
                    before_commit=reorder)
    return table_rows(sink)


def event_backfill_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day slice of the clickstream archive, in time order; report rows per day.

    All days are flattened in one pass and written in one job, each day into its own partition,
    which is what appending the days one after another would leave in the table.
    """
    root, sink = _parts(spark, "event-backfill")
    ensure_utc(spark)
    web = common.web_capture(spark, tables_dir)
    day = F.to_date(F.try_to_timestamp(F.regexp_extract("capture_file", r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1),
                                       F.lit("yyyy/MM/dd")))
    # Finding the few bad bodies takes a second, cheap look at each body; keeping the parsed ones would cost far more.
    bad = events.quarantine(decode.with_body_status(web.where(day.isNotNull())))
    bad.write.parquet(f"{root}/work/quarantine")
    objs = events.with_written(events.parse_events(web).withColumn("slice_day", day).where(F.col("slice_day").isNotNull()))
    names = events.event_columns()[:-1]
    keyed = objs.select(*[events.default_value(k).alias(n) for k, n in zip(events.listed_keys(), names)],
                        F.col("body").alias("fullmsg"),
                        F.concat(F.date_format("slice_day", "yyyyMMdd"), F.lit("00_day")).alias(LOAD_SLICE))
    sink.create_or_append(keyed, EVENT_TABLE, (LOAD_SLICE,))
    table = sink.read(EVENT_TABLE)
    written = table.groupBy(F.to_date(F.substring(LOAD_SLICE, 1, 8), "yyyyMMdd").alias("slice_day")).agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count(F.when(F.col("ut_visitor_id") == jv.EVENT_MARKER, 1)).alias("nv_visitor_rows"))
    quarantined = spark.read.schema(bad.schema).parquet(f"{root}/work/quarantine").groupBy(day.alias("slice_day")).agg(
        F.count(F.lit(1)).alias("quarantined"))
    days = web.select(day.alias("slice_day")).where(F.col("slice_day").isNotNull()).distinct()
    return days.join(written, "slice_day", "left").join(quarantined, "slice_day", "left").select(
        "slice_day", F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
        F.coalesce("nv_visitor_rows", F.lit(0)).alias("nv_visitor_rows"))


def event_slice_resume(spark: SparkSession, tables_dir: str, slice_time: str, depth: str, root: str,
                       before_commit: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run (or re-run after a stop) one slice against the table and ledger kept under ``root``."""
    sink = TableSink(spark, f"{root}/warehouse", "_" + root.rstrip("/").rsplit("-", 1)[-1])
    records = capture.slice_rows(common.web_capture(spark, tables_dir), slice_time, depth)
    run_event_slice(spark, records, slice_time, depth, sink, f"{root}/work", ledger=Ledger(spark, f"{root}/ledger"),
                    before_commit=before_commit)
    sid = slice_id(slice_time, depth)
    if not sink.exists(EVENT_TABLE):
        return empty_event_rows(spark)
    return sink.read(EVENT_TABLE).where(F.col(LOAD_SLICE) == sid).drop(LOAD_SLICE)
