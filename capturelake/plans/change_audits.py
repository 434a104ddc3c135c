"""Audits of what changes did: the fields they altered, and the rows that producer retries added."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capturelake.functions import paths
from capturelake.functions.jsonvalues import image_value, map_value
from capturelake.operators import cdc, sequences
from capturelake.plans import common
from capturelake.session import checkpoint_root
from capturelake.sources import catalog

ORDER = "changeSequence"


def previous_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``changeSequence`` of each change with that of its key's change before it as ``previous`` (NULL for the first).

    ``changes`` has one row per ``changeSequence``. Keys are split along their changes, so one key with very many is
    spread over tasks.
    """
    return sequences.max_before(changes.select(*keys, ORDER), keys, [ORDER], sequences.text_prefix_chunk(ORDER), ORDER) \
        .select(ORDER, F.col("max_before").alias("previous"))


def cdc_field_change_audit(spark: SparkSession, tables_dir: str, unknown: Observation | None = None) -> DataFrame:
    """Every field that an update changed, with its old and new value, over all configured tables.

    The old row is the update's before image or, without one, the data image of the key's previous change.
    Updates with neither give no rows; while the result is read, ``unknown`` counts them as ``updates``.
    """
    checkpoint_root(spark)
    routes = catalog.routing_table(common.feed_catalog(spark, tables_dir))
    changes = cdc.route(cdc.distinct_changes(common.data_messages(spark, tables_dir)), routes).select(
        "feed_pos", "columns", map_value(F.col("data"), F.element_at("columns", 1)).alias("key_value"), ORDER, "msg_timestamp",
        "operation", "data", "before_image").checkpoint()
    updates = changes.where("operation = 'UPDATE'")
    lacking = updates.where("before_image is null").select(ORDER)
    earlier = changes.select(F.col(ORDER).alias("previous"), F.when(F.col("operation") != "DELETE", F.col("data")).alias("earlier"))
    found = previous_changes(changes, ["feed_pos", "key_value"]).join(lacking, ORDER, "left_semi").join(earlier, "previous") \
        .select(ORDER, "earlier")
    compared = updates.join(found, ORDER, "left").withColumn("old", F.coalesce("before_image", "earlier")) \
        .observe(unknown or Observation("updates without an old row"), F.count_if(F.col("old").isNull()).alias("updates"))
    fields = F.transform("columns", lambda c: F.struct(
        c.alias("column_name"), image_value(F.col("old"), c).alias("old_value"), image_value(F.col("data"), c).alias("new_value")))
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    source = F.when(F.col("before_image").isNotNull(), "before_image").otherwise("previous_change")
    return compared.where("old is not null").select(
        "feed_pos", "key_value", F.col(ORDER).alias("change_sequence"), paths.commit_time("msg_timestamp").alias("changed_at"),
        source.alias("old_from"), F.inline(changed)
    ).select("feed_pos", "key_value", "change_sequence", "changed_at", "column_name", "old_value", "new_value", "old_from")


def capture_retry_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour slice and target, the change-log rows that exist only because a message was sent or stored again.

    A *copy* repeats the file and sequence number of another record. A *retry* has the body of a record with a
    smaller sequence number in its broker partition, whatever the hour. Equal bodies reach the same target, so
    looking among the records that give change-log rows finds all of them.
    """
    env = cdc.parse_envelope(common.cdc_capture(spark, tables_dir), keep_digest=True)
    routes = catalog.routing_table(common.feed_catalog(spark, tables_dir))
    good = cdc.with_change_flags(cdc.route(cdc.data_messages(env), routes)).where("not bad")
    body = ["partition", "body_digest"]
    group = [*body, "slice_start", "target_table", "rows_each"]
    records = good.groupBy(
        F.substring_index("capture_file", "/", 1).alias("partition"), "body_digest", paths.slice_hour("capture_file").alias("slice_start"),
        F.col("targetSourceImageTable").alias("target_table"), F.when(F.col("moved"), 2).otherwise(1).alias("rows_each"),
        "capture_file", "SequenceNumber").agg(F.count("*").alias("stored"))
    # Records of one body are counted per hour and sequence number first, so a body sent very often leaves few rows to compare.
    numbers = records.groupBy(*group, "SequenceNumber").agg(F.count("*").alias("files"), F.sum("stored").alias("stored"))
    hours = numbers.groupBy(*group).agg(F.min_by("files", "SequenceNumber").alias("files_of_first"), F.min("SequenceNumber").alias("first"),
                                        F.sum("files").alias("files"), F.sum("stored").alias("stored"))
    original = F.when(F.col("first") == F.min("first").over(Window.partitionBy(*body)), F.col("files_of_first")).otherwise(0)
    return hours.withColumn("retries", F.col("files") - original).groupBy("slice_start", "target_table").agg(
        F.sum(F.col("stored") * F.col("rows_each")).alias("change_rows"),
        F.sum(F.col("retries") * F.col("rows_each")).alias("retry_rows"),
        F.sum((F.col("stored") - F.col("files")) * F.col("rows_each")).alias("copy_rows")
    ).withColumn("retry_share", F.col("retry_rows") / F.col("change_rows"))
