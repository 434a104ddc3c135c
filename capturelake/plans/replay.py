"""Replaying updates that were set aside because their before image was missing.

An update that may have moved a row's business date needs the row as it was. Where the source did not send it,
the data image of the key's previous change stands in. A replay looks up the records that the quarantine names,
appends the rows of those it can recover to the change log and takes them out of the quarantine. Records that
the log already holds are not appended again, so a replay that stopped partway can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions.jsonvalues import map_value
from capturelake.operators import cdc
from capturelake.plans import common
from capturelake.plans.cdc_jobs import LOAD_SLICE, backfill
from capturelake.plans.change_audits import ORDER, previous_changes
from capturelake.plans.erasure import QUARANTINE_TABLE, remove_rows
from capturelake.session import work_dir
from capturelake.sinks.tables import TableSink
from capturelake.sources.catalog import Feed

POLICY_FEED = 1
#: Load partition of recovered rows.
REPLAYED = "replayed"
RECORD = ("capture_file", "SequenceNumber")
#: Columns of a change log that name the record a row comes from.
RECORD_AUDITS = {"SequenceNumber": "audit_eventhub_SequenceNumber", "Offset": "audit_eventhub_Offset", ORDER: "audit_msg_changeSequence"}


def with_substitutes(bad: DataFrame, messages: DataFrame, key_column: str) -> DataFrame:
    """Bad updates judged again, with the data image of their key's previous change as before image.

    ``messages`` are all routed messages of the feed. A previous change that deleted the row gives no image, and neither
    does a null key; such updates stay ``bad``.
    """
    key = map_value(F.col("data"), key_column)
    changes = cdc.distinct_changes(messages).select(ORDER, key.alias("key"), F.when(F.col("operation") != "DELETE", F.col("data")).alias("before_image"))
    before = previous_changes(changes.where("key is not null"), ["key"]).join(bad.select(ORDER).distinct(), ORDER, "left_semi") \
        .join(changes.select(F.col(ORDER).alias("previous"), "before_image"), "previous").select(ORDER, "before_image")
    plain = bad.drop("bad", "bad_reason", "moved", "before", "has_before_data")
    return cdc.with_change_flags(plain.join(before, ORDER, "left").withColumn("has_before_data", F.col("before_image").isNotNull()))


def replay(sink: TableSink, feed: Feed, messages: DataFrame, work: str, quarantine: str = QUARANTINE_TABLE) -> int:
    """Append what can be recovered of a feed's quarantined updates to its change log; return the rows appended.

    ``messages`` are the feed's routed messages and ``work`` is a new folder.
    """
    held = sink.read(quarantine).where(F.col("feed_pos") == feed.feed_pos).select(*RECORD).distinct()
    bad = cdc.with_change_flags(messages).where("bad").join(held, [*RECORD], "left_semi")
    again = with_substitutes(bad, messages, feed.columns[0]).checkpoint()
    rows = cdc.expand_changes(again)
    present = sink.read(feed.target_table).where(F.col(LOAD_SLICE) == REPLAYED).select(*[F.col(c).alias(f"held_{c}") for c in RECORD_AUDITS.values()])
    same = [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in RECORD_AUDITS.values()]
    new = cdc.feed_rows(rows, feed.columns).join(present.distinct(), same, "left_anti").withColumn(LOAD_SLICE, F.lit(REPLAYED))
    new.write.parquet(f"{work}/recovered")
    staged = sink.spark.read.schema(new.schema).parquet(f"{work}/recovered")
    sink.append_by_position(staged, feed.target_table)
    done = again.where("not bad").select(*[F.col(c).alias(f"done_{c}") for c in RECORD]).distinct()
    recovered = (F.col("feed_pos") == feed.feed_pos) & (F.col("capture_file") == F.col("done_capture_file")) \
        & (F.col("SequenceNumber") == F.col("done_SequenceNumber"))
    remove_rows(sink, quarantine, done, recovered, f"{work}/quarantine")
    return staged.count()


def cdc_replay_bad_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the policy change log, replay the updates set aside meanwhile, and return the rows that this added."""
    root = work_dir(spark, "replay")
    sink = TableSink(spark, f"{root}/warehouse", "_" + root.rsplit("-", 1)[-1])
    messages, feed = common.feed_messages(spark, tables_dir, POLICY_FEED)
    only = common.feed_catalog(spark, tables_dir).where(F.col("feed_pos") == POLICY_FEED)
    backfill(spark, common.cdc_capture(spark, tables_dir), only, sink, f"{root}/work", QUARANTINE_TABLE)
    replay(sink, feed, messages.checkpoint(), f"{root}/replay")
    return sink.read(feed.target_table).where(F.col(LOAD_SLICE) == REPLAYED).drop(LOAD_SLICE)
