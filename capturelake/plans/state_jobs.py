"""The keyed current-state table of one feed, merged slice by slice in time order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.operators import cdc
from capturelake.operators.keyed_state import KeyedState
from capturelake.plans import common
from capturelake.session import ensure_utc, work_dir
from capturelake.sources import capture, catalog


def merge_slices(spark: SparkSession, messages: DataFrame, key_column: str, state: KeyedState, depth: str = "hour") -> None:
    """Merge every ``depth`` slice (hour or day) of ``messages`` into the state, earliest first.

    A restart goes on after the last slice that was merged.
    """
    ensure_utc(spark)
    starts = capture.hours_present(messages) if depth == "hour" else \
        [_dt.datetime(d.year, d.month, d.day) for d in capture.days_present(messages)]
    for start in starts:
        part = capture.slice_rows(messages, start.strftime("%Y-%m-%d %H:%M:%S"), depth)
        state.merge(start.strftime("%Y%m%d%H") + "_" + depth, part, key_column)


def cdc_upsert_current_state(spark: SparkSession, tables_dir: str, feed_pos: int = 1,
                             depth: str = "hour") -> DataFrame:
    """The policy table after merging every hour slice of its changes in time order."""
    cat = common.feed_catalog(spark, tables_dir)
    feed = next(f for f in catalog.load_feeds(cat) if f.feed_pos == feed_pos)
    routes = catalog.routing_table(cat.where(F.col("feed_pos") == feed_pos))
    msgs = cdc.route(common.data_messages(spark, tables_dir), routes).select(
        "capture_file", "data", "operation", "changeSequence").persist()
    state = KeyedState(spark, work_dir(spark, "upsert"))
    merge_slices(spark, msgs, feed.columns[0], state, depth)
    msgs.unpersist()
    return state.live_rows(feed.columns)
