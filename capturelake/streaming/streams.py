"""Structured Streaming over a capture archive.

The archive is read as a file stream: each capture file is processed once, progress is kept in
the query's checkpoint, and a restart continues with the files not yet committed. Sinks are
written from ``foreachBatch`` so that a replayed batch (same batch id after a failure) replaces
its own output instead of adding it again.

* :func:`wide_table_stream` appends each batch's flattened events to the event table.
* :func:`change_log_stream` keeps every feed's change log equal to running the hour slices seen
  so far in time order: a batch's change rows are staged by hour, then each target gets the
  staged rows of every hour at or after its last refresh hour, rewriting only touched hours.
* :func:`current_state_stream` merges each batch's changes into a keyed state table.
* :func:`windowed_counts`, :func:`session_windows` and :func:`dedup_events` are event-time
  operators with a watermark that bounds their state. Windows that are still open when a stream
  stops are read from its state.
"""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.functions import jsonvalues as jv
from capturelake.functions import paths
from capturelake.operators import cdc, decode, events
from capturelake.operators.keyed_state import KeyedState
from capturelake.sinks.tables import TableSink, by_partition
from capturelake.sources import capture, catalog

AVRO_CAPTURE_SCHEMA = T.StructType([
    T.StructField("SequenceNumber", T.LongType()), T.StructField("Offset", T.StringType()),
    T.StructField("EnqueuedTimeUtc", T.StringType()),
    T.StructField("Properties", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                           T.StructField("value", T.StringType())]))),
    T.StructField("Body", T.BinaryType()),
])
LOAD_SLICE = "load_slice"


def capture_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Capture records of every Avro file below ``root`` as a stream, with ``capture_file``.

    A batch takes as many files as one of the two limits allows. Every batch has a fixed cost, and capture files may be
    tiny, so catching up on an archive takes far fewer batches with a limit in bytes.
    """
    reader = spark.readStream.format(capture.avro_format(spark)).schema(AVRO_CAPTURE_SCHEMA) \
        .option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = reader.load(root.rstrip("/"))
    rel = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+/[^/]+)$", 1)
    return df.select(rel.alias("capture_file"), "SequenceNumber", "Offset", "EnqueuedTimeUtc", "Body")


#: Shuffle partitions of a stream for each core, at most.
PARTITIONS_PER_CORE = 3


@contextmanager
def stream_settings(spark: SparkSession):
    """Settings for streams that start and run meanwhile.

    Spark does not merge small shuffle partitions in streams, and each one costs a task and, with state, a few files in
    every batch. A batch also looks up its files in a job that by default has a task for every file.
    """
    cores = spark.sparkContext.defaultParallelism
    most = {"spark.sql.shuffle.partitions": PARTITIONS_PER_CORE * cores, "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4 * cores}
    old = {name: spark.conf.get(name) for name in most}
    for name, limit in most.items():
        spark.conf.set(name, str(min(int(old[name]), limit)))
    try:
        yield
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def run(query_builder, checkpoint: str, available_now: bool = True, max_batches: int | None = None):
    """Start a stream writer, wait for it, and return the finished query.

    With ``max_batches`` the query is stopped after that many batches (for staged restarts).
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_settings(SparkSession.active()):
        q = writer.start()
        if max_batches is None:
            q.awaitTermination()
        else:
            while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < max_batches):
                time.sleep(0.2)
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return q


# ---------------------------------------------------------------- event table

def wide_table_stream(stream: DataFrame, sink: TableSink, table: str, quarantine_dir: str):
    """A writer that appends each batch's wide rows to the event table, exactly once per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Finding the few bad bodies takes a second, cheap look at each body; keeping the parsed ones would cost far more.
        events.quarantine(decode.with_body_status(batch)).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")
        rows = events.wide_table(batch).withColumn(LOAD_SLICE, F.lit(f"batch_{batch_id:08d}"))
        sink.ensure(table, events.event_columns(), (LOAD_SLICE,))
        sink.replace_partitions(rows.select(*sink.columns(table)), table)
    return stream.writeStream.foreachBatch(write)


# ---------------------------------------------------------------- change logs

def change_log_stream(stream: DataFrame, catalog_df: DataFrame, sink: TableSink, work: str):
    """A writer that keeps every feed's change log current, hour slice by hour slice."""
    spark = catalog_df.sparkSession
    feeds = {f.feed_pos: f for f in catalog.load_feeds(catalog_df)}
    catalog.check_catalog(catalog_df)
    routes = catalog.routing_table(catalog_df).persist()
    staged_root = f"{work}/staged"

    def write(batch: DataFrame, batch_id: int) -> None:
        env = cdc.parse_envelope(batch).persist()
        flagged = cdc.with_change_flags(cdc.route(cdc.data_messages(env), routes))
        rows = cdc.expand_changes(flagged).withColumn("slice_start", paths.slice_hour("capture_file"))
        refresh = flagged.where(F.col("operation") == "REFRESH").select(
            paths.slice_hour("capture_file").alias("slice_start"), "feed_pos").distinct() \
            .withColumn("refresh", F.lit(True))
        cdc.quarantine_bodies(env).write.mode("overwrite").parquet(f"{work}/quarantine/bodies/batch={batch_id}")
        cdc.quarantine_rows(flagged).write.mode("overwrite").parquet(f"{work}/quarantine/rows/batch={batch_id}")
        rows.write.mode("overwrite").parquet(f"{staged_root}/rows/batch={batch_id}")
        refresh.write.mode("overwrite").parquet(f"{staged_root}/refresh/batch={batch_id}")
        env.unpersist()
        touched = spark.read.parquet(f"{staged_root}/rows/batch={batch_id}").select("feed_pos", "slice_start").distinct()
        apply_hours(spark, staged_root, touched.collect(), feeds, sink)

    return stream.writeStream.foreachBatch(write)


def apply_hours(spark: SparkSession, staged_root: str, touched: list, feeds: dict, sink: TableSink) -> None:
    """Bring each touched target up to date with the staged rows of all batches so far."""
    all_rows = spark.read.parquet(f"{staged_root}/rows")
    all_refresh = spark.read.parquet(f"{staged_root}/refresh")
    last = {r["feed_pos"]: r["h"] for r in all_refresh.groupBy("feed_pos").agg(F.max("slice_start").alias("h")).collect()}
    by_feed: dict = {}
    for r in touched:
        by_feed.setdefault(r["feed_pos"], set()).add(r["slice_start"])
    for pos, hours in sorted(by_feed.items()):
        feed = feeds[pos]
        cut = last.get(pos)
        keep = [h for h in hours if cut is None or h >= cut]
        if not keep:
            continue
        sink.ensure(feed.target_table, list(feed.columns) + list(cdc.AUDIT_COLUMNS), (LOAD_SLICE,))
        label = F.concat(F.date_format("slice_start", "yyyyMMddHH"), F.lit("_hour"))
        mine = all_rows.where(F.col("feed_pos") == pos)

        def layout(part: DataFrame) -> DataFrame:
            return by_partition(part.select(*[F.col("values")[i].alias(c) for i, c in enumerate(feed.columns)],
                                            *cdc.AUDIT_COLUMNS, label.alias(LOAD_SLICE)), LOAD_SLICE)
        if cut is not None and cut in hours:
            sink.replace_table(layout(mine.where(F.col("slice_start") >= F.lit(cut))), feed.target_table)
        else:
            sink.replace_partitions(layout(mine.where(F.col("slice_start").isin(*keep))), feed.target_table)


# ---------------------------------------------------------------- keyed state

def current_state_stream(stream: DataFrame, routes: DataFrame, key_column: str, state: KeyedState):
    """A writer that merges each batch's changes into the keyed state, once per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        state.merge(f"{batch_id:08d}", cdc.route(cdc.data_messages(cdc.parse_envelope(batch)), routes), key_column)

    return stream.writeStream.foreachBatch(write)


# ---------------------------------------------------------------- event-time operators

def _timed_events(stream: DataFrame) -> DataFrame:
    """Events with a time: ``event_uuid, event_time, event_name, visitor_id``. Parsing only their keys takes far less time than all."""
    parsed = events.objects(events.parse_events(stream, ("event_name", "ut.visitor_id")))
    text = {name: jv.json_string(events.key(key)) for name, key in (
        ("event_uuid", "event_uuid"), ("event_time", "event_timestamp"), ("event_name", "event_name"), ("visitor_id", "ut.visitor_id"))}
    return parsed.where(text["event_time"].isNotNull()).select(
        *[(paths.iso_time(c) if name == "event_time" else c).alias(name) for name, c in text.items()])


def windowed_counts(stream: DataFrame, watermark: str = "49 hours", width: str = "10 minutes") -> DataFrame:
    """Records and page views per event-time window, for append mode: a window comes out once the watermark passes it."""
    ev = _timed_events(stream).withWatermark("event_time", watermark)
    return ev.groupBy(F.window("event_time", width).alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("event_name") == "view", 1)).alias("page_views")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "page_views")


def open_windowed_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that :func:`windowed_counts` has not put out yet, from the state of its stopped stream."""
    counts = F.col("value").cast("struct<records:bigint,page_views:bigint>")
    return spark.read.format("statestore").load(checkpoint).select(
        F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"), counts.alias("c")
    ).select("window_start", "window_end", "c.*")


def _session_bounds(window: str) -> list[Column]:
    """Start and end of a session. Spark adds an event to a session that ends where the event starts, so the gap is a microsecond short."""
    return [F.col(f"{window}.start").alias("session_start"), F.timestamp_micros(F.unix_micros(f"{window}.end") + 1).alias("session_end")]


def session_windows(stream: DataFrame, watermark: str = "49 hours", gap_minutes: int = 30) -> DataFrame:
    """Visitor activity sessions, for append mode: a session comes out once the watermark passes its end."""
    ev = _timed_events(stream).where(events.non_empty("visitor_id")).withWatermark("event_time", watermark)
    return ev.groupBy("visitor_id", F.session_window("event_time", f"{gap_minutes} minutes -1 microseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("records")).select("visitor_id", *_session_bounds("s"), "records")


def open_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions that :func:`session_windows` has not put out yet, from the state of its stopped stream."""
    return spark.read.format("statestore").load(checkpoint).select(
        "key.visitor_id", *_session_bounds("value.session_window"), F.col("value.count").alias("records"))


def dedup_events(stream: DataFrame, watermark: str = "49 hours") -> DataFrame:
    """Each event_uuid once; the dedup state of an event expires behind the watermark."""
    ev = _timed_events(stream).where(F.col("event_uuid").isNotNull()).withWatermark("event_time", watermark)
    return ev.dropDuplicatesWithinWatermark(["event_uuid"]).select("event_uuid", "event_time", "visitor_id")


def appended_writer(result: DataFrame, out_dir: str, mode: str = "append"):
    """Write each batch's output rows to the batch's own folder (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
    return result.writeStream.outputMode(mode).foreachBatch(write)
