"""Reports that combine the states of several tables in the change archive.

Changes count once per ``changeSequence``, which also orders them across tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.functions.jsonvalues import image_value, map_value
from capturelake.functions.paths import commit_time
from capturelake.operators import cdc, sequences
from capturelake.plans import common
from capturelake.session import checkpoint_root
from capturelake.sources import catalog

POLICY_FEED, CLAIM_FEED = 1, 2
#: Columns of the policy that a claim is checked against.
COVER_COLUMNS = ("PRODUCT_CODE", "POLICY_STATUS", "START_DATE")
#: Reload messages further apart than this belong to different reloads.
RELOAD_GAP_MINUTES = 10
ORDER = "changeSequence"


def images_as_of(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Events (``key``, ``changeSequence`` and others) with the ``image`` of their key at that moment.

    ``changes`` has ``key, changeSequence, operation, data, before_image``. The last change before an
    event decides: its data image, or none after a delete. Where a key only has later changes the first
    of them tells: the data image of a delete, else its before image. Keys are split along their changes,
    so one key with very many changes and events is spread over tasks; null keys have no image.
    """
    moments = events.select("key", ORDER, F.lit(None).cast("string").alias("changed")).unionByName(
        changes.select("key", ORDER, F.col(ORDER).alias("changed"))).where("key is not null")
    last = sequences.max_before(moments, ["key"], [ORDER], sequences.text_prefix_chunk(ORDER), "changed") \
        .where("changed is null").select(ORDER, F.col("max_before").alias("last"))
    then = changes.select(F.col(ORDER).alias("last"), F.when(F.col("operation") != "DELETE", F.col("data")).alias("then"))
    first = changes.groupBy("key").agg(F.min_by(F.when(F.col("operation") == "DELETE", F.col("data")).otherwise(F.col("before_image")),
                                                F.col(ORDER)).alias("first"))
    return events.join(last, ORDER, "left").join(then, "last", "left").join(first, "key", "left").select(
        *events.columns, F.when(F.col("last").isNull(), F.col("first")).otherwise(F.col("then")).alias("image"))


def cdc_claim_policy_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each claim with its policy as it stood when the claim was recorded, to check cover at that moment."""
    checkpoint_root(spark)
    feeds = {f.feed_pos: f for f in catalog.load_feeds(common.feed_catalog(spark, tables_dir))}
    policy, claim = feeds[POLICY_FEED], feeds[CLAIM_FEED]
    wanted = F.lower("schema_table").isin(policy.source_table.lower(), claim.source_table.lower())
    changes = cdc.distinct_changes(common.data_messages(spark, tables_dir).where(wanted)).checkpoint()

    def of(feed: catalog.Feed) -> DataFrame:
        return changes.where(F.lower("schema_table") == feed.source_table.lower())

    claim_key, policy_key = claim.columns[0], policy.columns[0]
    recorded = F.struct(ORDER, "msg_timestamp", map_value(F.col("data"), policy_key).alias("key"),
                        image_value(F.col("data"), policy_key).alias(policy_key))
    claims = of(claim).where("operation = 'INSERT'").groupBy(map_value(F.col("data"), claim_key).alias(claim_key)) \
        .agg(F.min_by(recorded, F.col(ORDER)).alias("c")).where(F.col(claim_key).isNotNull()).select(claim_key, "c.*")
    policies = of(policy).select(map_value(F.col("data"), policy_key).alias("key"), ORDER, "operation", "data", "before_image")
    found = F.col("image").isNotNull()
    return images_as_of(claims, policies).select(
        claim_key, policy_key, commit_time("msg_timestamp").alias("recorded_at"), found.alias("policy_found"),
        *[F.when(found, image_value(F.col("image"), c)).alias(c) for c in COVER_COLUMNS])


def last_reload_starts(reloads: DataFrame, gap_minutes: int = RELOAD_GAP_MINUTES) -> DataFrame:
    """``feed_pos`` and ``reloaded_from``, the sequence of the first message of each feed's last full reload.

    ``reloads`` has ``feed_pos, changeSequence, commit_time`` of reload messages. A longer gap between
    commit times, in order of sequence, starts another reload.
    """
    timed = sequences.lead_within(reloads, ["feed_pos"], [ORDER], sequences.text_prefix_chunk(ORDER), [ORDER, "commit_time"])
    apart = F.unix_micros("next_commit_time") - F.unix_micros("commit_time") > gap_minutes * 60_000_000
    return timed.groupBy("feed_pos").agg(F.coalesce(F.max(F.when(apart, F.col(f"next_{ORDER}"))), F.min(ORDER)).alias("reloaded_from"))


def cdc_current_state_all_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of every configured feed in one table, by feed and key; a full reload empties its feed first."""
    checkpoint_root(spark)
    routes = catalog.routing_table(common.feed_catalog(spark, tables_dir))
    changes = cdc.route(cdc.distinct_changes(common.data_messages(spark, tables_dir)), routes).select(
        "feed_pos", "targetSourceImageTable", "columns", ORDER, "operation", "data", commit_time("msg_timestamp").alias("commit_time")).checkpoint()
    starts = last_reload_starts(changes.where("operation = 'REFRESH'").select("feed_pos", ORDER, "commit_time"))
    # One row per feed of the catalog.
    standing = changes.join(F.broadcast(starts), "feed_pos", "left").where(F.col("reloaded_from").isNull() | (F.col(ORDER) >= F.col("reloaded_from")))
    last = standing.groupBy("feed_pos", map_value(F.col("data"), F.element_at("columns", 1)).alias("key_value")).agg(
        F.max_by(F.struct("targetSourceImageTable", "columns", ORDER, "operation", "data"), F.col(ORDER)).alias("last"))

    def value(column: Column) -> Column:
        return F.struct(column.alias("column_name"), image_value(F.col("last.data"), column).alias("value"))

    return last.where(F.col("last.operation") != "DELETE").select(
        "feed_pos", F.col("last.targetSourceImageTable").alias("target_table"), "key_value", F.transform("last.columns", value).alias("row_values"),
        F.col(f"last.{ORDER}").alias("last_change_sequence"), F.col("last.operation").alias("last_operation"))
