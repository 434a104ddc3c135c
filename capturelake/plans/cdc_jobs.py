"""The change-log job: land slices of the change archive as one change log per configured feed.

One slice run:

1. validates the catalog (a stopping problem fails the run before any write);
2. parses the slice's bodies once and routes data messages to their first matching feed;
3. expands change rows for all feeds in one pass and stages them as Parquet partitioned by feed,
   so each target's write reads only its own part and lineage is cut at the stage;
4. sets aside bodies that are not JSON objects and bad rows, with their capture fields;
5. writes each target once: a whole-table overwrite when any of its messages is a ``REFRESH``,
   else a load of the slice into the target's own ``load_slice`` partition, by column position;
6. records each finished target, so a restart writes only what is unfinished.

Backfills over many hour slices have the same result as running the hours one after another
(an overwrite at the last hour holding a ``REFRESH`` for a target, then appends), and compute it
in one pass: every target keeps the rows of hours at or after its last refresh hour.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions import labels, paths
from capturelake.operators import cdc
from capturelake.plans import common
from capturelake.session import checkpoint_root, ensure_utc, work_dir
from capturelake.sinks.ledger import Ledger
from capturelake.sinks.tables import TableSink, by_partition
from capturelake.sources import capture, catalog

LOAD_SLICE = "load_slice"
#: Marks a slice whose targets are all written; such a slice is not touched again.
WHOLE_SLICE = "whole slice"
REPORT_SCHEMA = "target_table string, source_table string, write_mode string, rows_written bigint, deleted_rows bigint"


def slice_id(slice_time: str, depth: str) -> str:
    y, m, d, h = paths.parse_slice(slice_time, depth)
    return f"{y}{m}{d}{h}_{depth}"


@dataclass
class SliceRun:
    report: DataFrame
    skipped: dict = field(default_factory=dict)
    warnings: list = field(default_factory=list)
    quarantined: int = 0


def expand_archive(records: DataFrame, catalog_df: DataFrame):
    """Parse, route and expand capture records; each body is parsed once, whatever is derived from it.

    Returns ``(envelope, flagged, rows)``: every record with its status, the routed messages with
    change flags, and the change-log rows of good messages (``values`` in column order).
    """
    checkpoint_root(records.sparkSession)
    env = cdc.parse_envelope(records).checkpoint()
    routes = catalog.routing_table(catalog_df)
    flagged = cdc.with_change_flags(cdc.route(cdc.data_messages(env), routes))
    return env, flagged, cdc.expand_changes(flagged)


def run_cdc_slice(spark: SparkSession, records: DataFrame, catalog_df: DataFrame, slice_time: str, depth: str,
                  sink: TableSink, work: str, ledger: Ledger | None = None,
                  on_target_written: Callable[[str], None] | None = None) -> SliceRun:
    """Land one slice's records (already selected by directory) into the change-log targets."""
    ensure_utc(spark)
    sid = slice_id(slice_time, depth)
    warnings = catalog.check_catalog(catalog_df)
    finished = f"{work}/reports/{sid}"
    if ledger is not None and ledger.is_done(sid, WHOLE_SLICE):
        return SliceRun(spark.read.schema(REPORT_SCHEMA).parquet(finished), {}, warnings)
    if records.isEmpty():
        return SliceRun(spark.createDataFrame([], REPORT_SCHEMA), {}, warnings)
    feeds = {f.feed_pos: f for f in catalog.load_feeds(catalog_df)}
    env, flagged, rows = expand_archive(records, catalog_df)
    run_tag = f"{sid}-{uuid.uuid4().hex[:8]}"
    stage = f"{work}/staged/{run_tag}"
    rows = rows.withColumn(LOAD_SLICE, F.lit(sid))
    rows.write.partitionBy("feed_pos").parquet(stage)
    bad_bodies = cdc.quarantine_bodies(env).withColumn("load_slice", F.lit(sid))
    bad_rows = cdc.quarantine_rows(flagged).withColumn("load_slice", F.lit(sid))
    bad_bodies.write.mode("overwrite").parquet(f"{work}/quarantine/{run_tag}/bodies")
    bad_rows.write.mode("overwrite").parquet(f"{work}/quarantine/{run_tag}/rows")
    staged = spark.read.schema(rows.schema).parquet(stage)  # may hold no row
    per_feed = {r["feed_pos"]: r for r in staged.groupBy("feed_pos").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("isDeleted") == "true", 1)).alias("deleted")).collect()}
    refresh = {r["feed_pos"] for r in flagged.where(F.col("operation") == "REFRESH")
               .select("feed_pos").distinct().collect()}
    skipped = {r["reason"]: r["count"] for r in env.select(
        F.when(F.col("body_status") != "object", F.col("body_status"))
        .when(~cdc.is_data_message(), F.lit("not_data")).alias("reason"))
        .where("reason IS NOT NULL").groupBy("reason").count().collect()}
    skipped["unconfigured"] = cdc.data_messages(env).join(
        F.broadcast(catalog.routing_table(catalog_df).select("route_key")),
        F.lower(F.col("schema_table")) == F.col("route_key"), "left_anti").count()
    report = []
    for pos in sorted(per_feed):
        feed = feeds[pos]
        mode = "overwrite" if pos in refresh else "append"
        report.append((feed.target_table, feed.source_table, mode, per_feed[pos]["rows"], per_feed[pos]["deleted"]))
        if ledger is not None and ledger.is_done(sid, feed.target_table):
            continue
        sink.ensure(feed.target_table, list(feed.columns) + list(cdc.AUDIT_COLUMNS), (LOAD_SLICE,))
        part = cdc.feed_rows(staged.where(F.col("feed_pos") == pos), feed.columns).withColumn(LOAD_SLICE, F.lit(sid))
        if mode == "overwrite":
            sink.replace_table(part, feed.target_table)
        else:
            sink.replace_partitions(part, feed.target_table)
        if ledger is not None:
            ledger.mark_done(sid, feed.target_table)
        if on_target_written is not None:
            on_target_written(feed.target_table)
    done = spark.createDataFrame(report, REPORT_SCHEMA)
    if ledger is not None:
        done.write.mode("ignore").parquet(finished)
        ledger.mark_done(sid, WHOLE_SLICE)
    return SliceRun(done, skipped, warnings, bad_bodies.count() + bad_rows.count())


def _session_parts(spark: SparkSession, purpose: str):
    root = work_dir(spark, purpose)
    suffix = "_" + root.rsplit("-", 1)[-1]
    return root, TableSink(spark, f"{root}/warehouse", suffix)


def cdc_slice_to_change_logs(spark: SparkSession, tables_dir: str, slice_time: str = "2024-01-01 00:00:00",
                             depth: str = "day") -> DataFrame:
    """Run the change-log job for one slice into fresh targets; return rows written per target."""
    root, sink = _session_parts(spark, "cdc-slice")
    records = capture.slice_rows(common.cdc_capture(spark, tables_dir), slice_time, depth)
    run = run_cdc_slice(spark, records, common.feed_catalog(spark, tables_dir), slice_time, depth, sink,
                        f"{root}/work", Ledger(spark, f"{root}/ledger"))
    return run.report


def target_rows(sink: TableSink, target: str) -> DataFrame:
    """A target's rows without its load partition column."""
    df = sink.read(target)
    return df.drop(LOAD_SLICE) if LOAD_SLICE in df.columns else df


# ---------------------------------------------------------------- many hours at once

def hourly_rows(spark: SparkSession, records: DataFrame, catalog_df: DataFrame):
    """Change rows of every hour slice, with ``slice_start``, and per (hour, feed) refresh flags."""
    env, flagged, rows = expand_archive(records, catalog_df)
    rows = rows.withColumn("slice_start", paths.slice_hour("capture_file"))
    refresh = flagged.where(F.col("operation") == "REFRESH").select(
        paths.slice_hour("capture_file").alias("slice_start"), "feed_pos").distinct()
    return env, flagged, rows, refresh


def _final_rows(rows: DataFrame, refresh: DataFrame) -> DataFrame:
    """Rows each target holds after every hour was run in time order."""
    last = refresh.groupBy("feed_pos").agg(F.max("slice_start").alias("last_refresh"))
    return rows.join(F.broadcast(last), "feed_pos", "left").where(
        F.col("last_refresh").isNull() | (F.col("slice_start") >= F.col("last_refresh")))


def _hour_label(hour: Column) -> Column:
    return F.concat(labels.label_compact(hour).substr(1, 10), F.lit("_hour"))


def backfill(spark: SparkSession, records: DataFrame, catalog_df: DataFrame, sink: TableSink, work: str,
             quarantine_table: str | None = None, quarantined_values: tuple[str, ...] = ()) -> DataFrame:
    """Run every hour slice of ``records`` in time order into the targets, in one pass.

    Each target is written once with the rows it would hold after the sequential run; each
    hour's rows land in that hour's ``load_slice`` partition. Bad rows go to a folder below ``work`` or
    to ``quarantine_table``, with the named values of their data image.
    """
    ensure_utc(spark)
    catalog.check_catalog(catalog_df)
    feeds = {f.feed_pos: f for f in catalog.load_feeds(catalog_df)}
    env, flagged, rows, refresh = hourly_rows(spark, records, catalog_df)
    cdc.quarantine_bodies(env).write.parquet(f"{work}/quarantine/bodies")
    bad = cdc.quarantine_rows(flagged, quarantined_values)
    if quarantine_table is None:
        bad.write.parquet(f"{work}/quarantine/rows")
    else:
        bad = bad.withColumn(LOAD_SLICE, _hour_label(paths.slice_hour("capture_file")))
        sink.create_or_append(by_partition(bad, LOAD_SLICE), quarantine_table, (LOAD_SLICE,))
    stage = f"{work}/backfill"
    final = _final_rows(rows, refresh).withColumn(LOAD_SLICE, _hour_label(F.col("slice_start")))
    final.write.mode("overwrite").partitionBy("feed_pos").parquet(stage)
    written = rows.groupBy("feed_pos").agg(F.countDistinct("slice_start").alias("slices_written")).collect()
    staged = spark.read.schema(final.schema).parquet(stage)
    present = {r["feed_pos"] for r in staged.select("feed_pos").distinct().collect()}
    for pos in sorted(r["feed_pos"] for r in written):
        feed = feeds[pos]
        sink.ensure(feed.target_table, list(feed.columns) + list(cdc.AUDIT_COLUMNS), (LOAD_SLICE,))
        if pos in present:
            part = staged.where(F.col("feed_pos") == pos).select(
                *[F.col("values")[i].alias(c) for i, c in enumerate(feed.columns)], *cdc.AUDIT_COLUMNS, LOAD_SLICE)
            sink.replace_table(by_partition(part, LOAD_SLICE), feed.target_table)
    counts = []
    for r in written:
        feed = feeds[r["feed_pos"]]
        t = target_rows(sink, feed.target_table)
        c = t.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("isDeleted") == "true", 1)).alias("d")).first()
        counts.append((feed.target_table, c["n"], c["d"], r["slices_written"]))
    return spark.createDataFrame(counts, "target_table string, rows_in_target bigint, deleted_rows bigint, slices_written bigint")


def cdc_backfill_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour slice of the change archive, in time order, from empty targets."""
    root, sink = _session_parts(spark, "cdc-backfill")
    return backfill(spark, common.cdc_capture(spark, tables_dir), common.feed_catalog(spark, tables_dir),
                    sink, f"{root}/work")


def backfill_by_hour(spark: SparkSession, records: DataFrame, catalog_df: DataFrame, sink: TableSink,
                     work: str, ledger: Ledger | None = None) -> DataFrame:
    """The same backfill as a loop of slice runs, one hour at a time, earliest first."""
    for hour in capture.hours_present(records):
        t = hour.strftime("%Y-%m-%d %H:%M:%S")
        run_cdc_slice(spark, capture.slice_rows(records, t, "hour"), catalog_df, t, "hour", sink, work, ledger)
    return spark.createDataFrame([], "x int")


def rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and deletions each target receives from every hour slice."""
    return change_counts(common.cdc_capture(spark, tables_dir), common.feed_catalog(spark, tables_dir))


def change_counts(records: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Per hour slice and target, the rows that :func:`run_cdc_slice` writes, without building them.

    A good message gives one row, and a second, deleted one when its business date moved. One refresh message
    makes the hour overwrite its target.
    """
    flagged = cdc.with_change_flags(cdc.route(cdc.data_messages(cdc.parse_envelope(records)), catalog.routing_table(catalog_df)))
    moved = F.count(F.when(F.col("moved"), 1))
    return flagged.where(~F.col("bad")).groupBy(
        paths.slice_hour("capture_file").alias("slice_start"), "feed_pos", F.col("targetSourceImageTable").alias("target_table")
    ).agg(F.when(F.max(F.col("operation") == "REFRESH"), F.lit("overwrite")).otherwise(F.lit("append")).alias("write_mode"),
          (F.count(F.lit(1)) + moved).alias("rows_written"),
          (F.count(F.when(F.col("operation") == "DELETE", 1)) + moved).alias("deleted_rows")).drop("feed_pos")


def cdc_slice_reconciliation(spark: SparkSession, tables_dir: str, check: bool = True) -> DataFrame:
    """Per hour slice: records in, records set aside by reason, and change-log rows out."""
    cat = common.feed_catalog(spark, tables_dir)
    env, flagged, rows, _ = hourly_rows(spark, common.cdc_capture(spark, tables_dir), cat)
    hour = paths.slice_hour("capture_file").alias("slice_start")
    inbound = env.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("body_status") != "object", 1)).alias("bad_bodies"),
        F.count(F.when((F.col("body_status") == "object") & ~cdc.is_data_message(), 1)).alias("not_data"),
        F.count(F.when(cdc.is_data_message(), 1)).alias("data"))
    routed = flagged.groupBy(hour).agg(F.count(F.lit(1)).alias("routed"),
                                       F.count(F.when(F.col("bad"), 1)).alias("bad_rows"))
    per = inbound.join(routed, "slice_start", "left").select(
        "slice_start", "records", "bad_bodies", "not_data",
        (F.col("data") - F.coalesce("routed", F.lit(0))).alias("unconfigured"),
        F.coalesce("routed", F.lit(0)).alias("routed"), F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"))
    out = rows.groupBy(F.col("slice_start")).agg(
        F.count(F.when(F.col("is_move_row"), 1)).alias("move_rows"), F.count(F.lit(1)).alias("rows_written"))
    rep = per.join(out, "slice_start", "left").select(
        "slice_start", "records", "bad_bodies", "not_data", "unconfigured", "routed", "bad_rows",
        F.coalesce("move_rows", F.lit(0)).alias("move_rows"), F.coalesce("rows_written", F.lit(0)).alias("rows_written")
    ).where("slice_start IS NOT NULL")
    if check:
        broken = rep.where(
            (F.col("records") != F.col("bad_bodies") + F.col("not_data") + F.col("unconfigured") + F.col("routed"))
            | (F.col("rows_written") != F.col("routed") - F.col("bad_rows") + F.col("move_rows"))).limit(1).count()
        if broken:
            raise RuntimeError("slice reconciliation failed: counts in and out do not add up")
    return rep


def cdc_refresh_table_contents(spark: SparkSession, tables_dir: str, feed_pos: int = 4) -> DataFrame:
    """What a refreshed reference table holds after every hour slice was loaded in order."""
    cat = common.feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    _, _, rows, refresh = hourly_rows(spark, common.cdc_capture(spark, tables_dir), cat)
    final = _final_rows(rows.where(F.col("feed_pos") == feed_pos), refresh.where(F.col("feed_pos") == feed_pos))
    return cdc.feed_rows(final, feed.columns)


# ---------------------------------------------------------------- sink checks on real tables

def _feed_slice_rows(spark: SparkSession, tables_dir: str, feed: catalog.Feed, slice_time: str, depth: str,
                     cat: DataFrame) -> DataFrame:
    records = capture.slice_rows(common.cdc_capture(spark, tables_dir), slice_time, depth)
    _, _, rows = expand_archive(records, cat)
    return cdc.feed_rows(rows.where(F.col("feed_pos") == feed.feed_pos), feed.columns)


def sink_append(spark: SparkSession, tables_dir: str, feed_pos: int = 2,
                first: str = "2024-01-01 09:00:00", second: str = "2024-01-01 10:00:00") -> DataFrame:
    """A change log holding one hour slice, with the next hour appended by column position."""
    root, sink = _session_parts(spark, "sink-append")
    cat = common.feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    sink.ensure(feed.target_table, list(feed.columns) + list(cdc.AUDIT_COLUMNS))
    for t in (first, second):
        sink.append_by_position(_feed_slice_rows(spark, tables_dir, feed, t, "hour", cat), feed.target_table)
    return sink.read(feed.target_table)


def sink_refresh(spark: SparkSession, tables_dir: str, feed_pos: int = 4,
                 first: str = "2023-12-30 00:00:00", second: str = "2024-01-02 00:00:00") -> DataFrame:
    """A partitioned change log replaced whole by a slice holding a full reload."""
    root, sink = _session_parts(spark, "sink-refresh")
    cat = common.feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    sink.ensure(feed.target_table, list(feed.columns) + list(cdc.AUDIT_COLUMNS), (LOAD_SLICE,))
    work = f"{root}/work"
    for t in (first, second):
        records = capture.slice_rows(common.cdc_capture(spark, tables_dir), t, "day")
        run_cdc_slice(spark, records, cat.where(F.col("feed_pos") == feed_pos), t, "day", sink, work)
    return target_rows(sink, feed.target_table)


def sink_partitioned(spark: SparkSession, tables_dir: str, feed_pos: int = 2,
                     day: str = "2024-01-01 00:00:00") -> DataFrame:
    """Every hour of a day written into a table partitioned by the slice labels; rows per partition."""
    root, sink = _session_parts(spark, "sink-partitioned")
    cat = common.feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    records = capture.slice_rows(common.cdc_capture(spark, tables_dir), day, "day")
    _, _, rows = expand_archive(records, cat)
    rows = rows.where(F.col("feed_pos") == feed_pos).withColumn("slice_start", paths.slice_hour("capture_file"))
    out = rows.select(*[F.col("values")[i].alias(c) for i, c in enumerate(feed.columns)], *cdc.AUDIT_COLUMNS,
                      *labels.label_parts(F.col("slice_start")))
    name = feed.target_table + "_by_hour"
    sink.ensure(name, list(feed.columns) + list(cdc.AUDIT_COLUMNS), labels.LABEL_COLUMNS)
    sink.replace_partitions(out, name)
    return sink.read(name).groupBy(*labels.LABEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("isDeleted") == "true", 1)).alias("deleted_rows"))


def cdc_slice_resume(spark: SparkSession, tables_dir: str, slice_time: str, depth: str, root: str,
                     on_target_written: Callable[[str], None] | None = None) -> DataFrame:
    """Run (or re-run after a stop) one slice against the targets and ledger kept under ``root``.

    Returns the run report with ``rows_in_target``, the rows each target holds from this slice.
    """
    sink = TableSink(spark, f"{root}/warehouse", "_" + root.rstrip("/").rsplit("-", 1)[-1])
    records = capture.slice_rows(common.cdc_capture(spark, tables_dir), slice_time, depth)
    run = run_cdc_slice(spark, records, common.feed_catalog(spark, tables_dir), slice_time, depth, sink,
                        f"{root}/work", Ledger(spark, f"{root}/ledger"), on_target_written)
    sid = slice_id(slice_time, depth)
    held = []
    for r in run.report.collect():
        t = sink.read(r["target_table"])
        n = t.where(F.col(LOAD_SLICE) == sid).count() if sink.exists(r["target_table"]) else 0
        held.append((r["target_table"], r["write_mode"], r["rows_written"], n))
    return spark.createDataFrame(held, "target_table string, write_mode string, rows_written bigint, rows_in_target bigint")
