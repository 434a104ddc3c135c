"""Reports over the change-message archive: envelope, routing, change rows, state and monitoring.

Unless a report says otherwise, a *change* is a data message counted once per
``changeSequence`` (producer retries and re-landed copies share it), its ``source_table`` is
``schema_table`` trimmed and upper-cased, and its commit time is the header ``timestamp`` in UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capturelake.functions import paths
from capturelake.functions.jsonvalues import MISSING_MARKER, decimal_amount, image_value, json_path, map_value
from capturelake.operators import cdc, sequences, state
from capturelake.operators.small import broadcast_if_small
from capturelake.plans import common
from capturelake.session import work_dir
from capturelake.sources import catalog

MEMBER_FEED, POLICY_FEED, CLAIM_FEED, PAYMENT_FEED, PRODUCT_FEED = 0, 1, 2, 3, 4


# ---------------------------------------------------------------- envelope and routing

def cdc_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The envelope of every JSON-object change body, beside its capture fields."""
    env = common.envelope(spark, tables_dir).where(F.col("body_status") == "object")
    return env.select("capture_file", "SequenceNumber", "Offset", "EnqueuedTimeUtc", "schema_table",
                      "operation", "changeSequence", "msg_timestamp", "streamPosition",
                      "transactionId", "has_before_data")


def cdc_data_messages(spark: SparkSession, tables_dir: str, skipped: Observation | None = None) -> DataFrame:
    """Data messages only. While they are read, ``skipped`` counts the other records by reason."""
    counts = [F.count_if(F.col("body_status") == r).alias(r) for r in ("empty", "not_json", "not_object")]
    other = F.count_if((F.col("body_status") == "object") & ~cdc.is_data_message()).alias("not_data")
    env = common.envelope(spark, tables_dir).observe(skipped or Observation("skipped records"), *counts, other)
    return cdc.data_messages(env).select("capture_file", "SequenceNumber", "schema_table", "operation")


def cdc_discover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (schema_table, operation) pairs, compared exactly, with message counts."""
    return common.data_messages(spark, tables_dir).groupBy("schema_table", "operation") \
        .agg(F.count(F.lit(1)).alias("messages"))


DISCOVER_SQL = """
SELECT json_extract_string(b, '$.message.data.schema_table') AS schema_table,
       json_extract_string(b, '$.message.headers.operation') AS operation,
       count(*) AS messages
FROM (SELECT decode(Body) AS b FROM cdc_capture
      WHERE Body IS NOT NULL AND octet_length(Body) > 0)
WHERE json_valid(b) AND json_type(b) = 'OBJECT' AND NOT starts_with(b, chr(65279))
  AND json_extract_string(b, '$.message.data.schema_table') IS NOT NULL
  AND json_extract_string(b, '$.message.headers.operation') IS NOT NULL
GROUP BY 1, 2
"""


def feed_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table name in the archive with the feed that covers it (NULL when none)."""
    names = common.data_messages(spark, tables_dir).groupBy("schema_table") \
        .agg(F.count(F.lit(1)).alias("messages"))
    routes = catalog.routing_table(common.feed_catalog(spark, tables_dir))
    routed = cdc.route(names, routes, "left")
    return routed.select("schema_table", "feed_pos", "targetSourceImageTable", "messages")


def cdc_table_filter(spark: SparkSession, tables_dir: str, table: str = "crm.policy") -> DataFrame:
    """Messages of one source table, whatever the case of its name."""
    env = common.envelope(spark, tables_dir)
    return env.where((F.col("body_status") == "object")
                     & (F.lower("schema_table") == F.lower(F.lit(table)))) \
        .select("capture_file", "SequenceNumber", "schema_table", "operation")


def json_path_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table, operation and before image by JSON path, NULL for bodies that cannot be read."""
    env = cdc.parse_envelope(common.cdc_capture(spark, tables_dir), keep_body=True)
    ok = F.col("body_status") == "object"
    return env.select(
        "capture_file", "SequenceNumber",
        F.when(ok, json_path(F.col("body"), "$.message.data.schema_table")).alias("schema_table"),
        F.when(ok, json_path(F.col("body"), "$.message.headers.operation")).alias("operation"),
        F.when(ok, json_path(F.col("body"), "$.message.beforeData")).alias("before_data"))


def feed_catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.catalog_columns(common.feed_catalog(spark, tables_dir))


def feed_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.validate_catalog(common.feed_catalog(spark, tables_dir))


# ---------------------------------------------------------------- change rows of one feed

def flagged_feed_messages(spark: SparkSession, tables_dir: str, feed_pos: int):
    msgs, feed = common.feed_messages(spark, tables_dir, feed_pos)
    return cdc.with_change_flags(msgs), feed


def cdc_feed_change_rows(spark: SparkSession, tables_dir: str, feed_pos: int = POLICY_FEED) -> DataFrame:
    """One feed's change-log rows over the whole archive, repeats included.

    Bad rows are written with their capture fields to a quarantine folder of the run.
    """
    flagged, feed = flagged_feed_messages(spark, tables_dir, feed_pos)
    quarantine = work_dir(spark, "quarantine")
    flagged = flagged.checkpoint()
    cdc.quarantine_rows(flagged).write.parquet(quarantine)
    return cdc.feed_rows(cdc.expand_changes(flagged), feed.columns)


def feed_bad_rows(spark: SparkSession, tables_dir: str, feed_pos: int = POLICY_FEED) -> DataFrame:
    """The messages of one feed set aside as bad rows, with their capture fields."""
    flagged, _ = flagged_feed_messages(spark, tables_dir, feed_pos)
    return cdc.quarantine_rows(flagged)


def cdc_soft_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member changes flagged deleted exactly for ``DELETE``; the feed tracks no date."""
    msgs, feed = common.feed_messages(spark, tables_dir, MEMBER_FEED)
    return msgs.select(image_value(F.col("data"), feed.columns[0]).alias(feed.columns[0]), "operation",
                       "SequenceNumber",
                       (F.col("operation") == "DELETE").cast("string").alias("isDeleted"))


def cdc_date_move(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy updates holding the business date in both images, and whether the date moved."""
    msgs, feed = common.feed_messages(spark, tables_dir, POLICY_FEED)
    bd = feed.business_date
    upd = msgs.where((F.col("operation") == "UPDATE") & F.col("has_before_data")).withColumnRenamed("before_image", "before")
    both = upd.where(F.array_contains(F.map_keys("data"), bd) & F.array_contains(F.map_keys("before"), bd))
    after_d = map_value(F.col("data"), bd)
    before_d = map_value(F.col("before"), bd)
    return both.select(map_value(F.col("data"), feed.columns[0]).alias(feed.columns[0]),
                       before_d.alias("before_date"), after_d.alias("after_date"), "changeSequence",
                       (~after_d.eqNullSafe(before_d)).alias("moved"))


def cdc_column_projection(spark: SparkSession, tables_dir: str, feed_pos: int = PAYMENT_FEED) -> DataFrame:
    """A feed's configured columns picked from each message's data image, in catalog order."""
    msgs, feed = common.feed_messages(spark, tables_dir, feed_pos)
    return msgs.select(*[image_value(F.col("data"), c).alias(c) for c in feed.columns])


def cdc_net_rows_by_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live minus cancelled policy change-log rows per business date."""
    rows = cdc_feed_change_rows(spark, tables_dir, POLICY_FEED)
    _, feed = common.feed_messages(spark, tables_dir, POLICY_FEED)
    return rows.groupBy(F.col(feed.business_date).alias("business_date")).agg(
        F.count(F.when(F.col("isDeleted") == "false", 1)).alias("live_rows"),
        F.count(F.when(F.col("isDeleted") == "true", 1)).alias("deleted_rows"),
    ).withColumn("net_rows", F.col("live_rows") - F.col("deleted_rows"))


def all_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-log rows of every feed, each message routed to its first matching feed."""
    routes = catalog.routing_table(common.feed_catalog(spark, tables_dir))
    flagged = cdc.with_change_flags(cdc.route(common.data_messages(spark, tables_dir), routes))
    return cdc.expand_changes(flagged)


def cdc_column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, missing-column markers and empty strings per change-log column."""
    rows = all_feed_rows(spark, tables_dir)
    per_pos = rows.select("feed_pos", "targetSourceImageTable", F.posexplode("values").alias("pos", "v")) \
        .groupBy("feed_pos", "targetSourceImageTable", "pos").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("v").isNull(), 1)).alias("null_rows"),
        F.count(F.when(F.col("v") == MISSING_MARKER, 1)).alias("marker_rows"),
        F.count(F.when(F.col("v") == "", 1)).alias("empty_rows"))
    cols = catalog.catalog_columns(common.feed_catalog(spark, tables_dir)).select(
        "feed_pos", F.col("column_pos").alias("pos"), F.col("columnName").alias("column_name"))
    return per_pos.join(broadcast_if_small(cols), ["feed_pos", "pos"]).select(
        F.col("targetSourceImageTable").alias("target_table"), "column_name", "rows", "null_rows",
        "marker_rows", "empty_rows")


# ---------------------------------------------------------------- current state and history

def _current(spark: SparkSession, tables_dir: str, feed_pos: int, **names) -> DataFrame:
    msgs, feed = common.feed_messages(spark, tables_dir, feed_pos)
    return state.current_rows(msgs, feed.columns, **names)


def cdc_current_state(spark: SparkSession, tables_dir: str, feed_pos: int = MEMBER_FEED) -> DataFrame:
    """Latest live image of every key of a feed's table over the whole archive."""
    return _current(spark, tables_dir, feed_pos)


def cdc_state_as_of(spark: SparkSession, tables_dir: str,
                    moment: str = "2024-01-01 12:00:00", feed_pos: int = POLICY_FEED) -> DataFrame:
    """The feed's table as it stood at a moment: changes committed at or before it."""
    msgs, feed = common.feed_messages(spark, tables_dir, feed_pos)
    m = _dt.datetime.strptime(moment, "%Y-%m-%d %H:%M:%S")
    upto = msgs.where(paths.commit_time("msg_timestamp") <= F.lit(m))
    return state.current_rows(upto, feed.columns, sequence_name="as_of_change_sequence", operation_name=None)


SCD2_COLUMNS = ("PRODUCT_CODE", "POLICY_STATUS", "START_DATE", "PREMIUM_AMOUNT")


def cdc_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every policy with validity intervals."""
    msgs, feed = common.feed_messages(spark, tables_dir, POLICY_FEED)
    changes = cdc.distinct_changes(msgs).withColumn("commit_time", paths.commit_time("msg_timestamp"))
    h = state.history(changes, feed.columns[0])
    return h.select(F.col("_key").alias(feed.columns[0]), "version", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    *[image_value(F.col("data"), c).alias(c) for c in SCD2_COLUMNS])


def cdc_policy_member_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current policies with their current member's state and status, or a missing member."""
    pol = _current(spark, tables_dir, POLICY_FEED)
    mem = _current(spark, tables_dir, MEMBER_FEED).select(
        F.col("MEMBER_ID").alias("_mid"), F.col("STATE").alias("member_state"),
        F.col("MEMBER_STATUS").alias("member_status"))
    j = pol.join(mem, pol["MEMBER_ID"] == mem["_mid"], "left")
    return j.select("POLICY_ID", "MEMBER_ID", "POLICY_STATUS", "PRODUCT_CODE",
                    F.col("_mid").isNotNull().alias("member_found"), "member_state", "member_status")


def _current_images(spark: SparkSession, tables_dir: str, feed_pos: int) -> DataFrame:
    """Current rows of a feed as raw images, for reports that read unconfigured fields."""
    msgs, feed = common.feed_messages(spark, tables_dir, feed_pos)
    latest = state.latest_per_key(msgs, feed.columns[0]).where(F.col("last.operation") != "DELETE")
    return latest.select(F.col("_key"), F.col("last.data").alias("data"))


def cdc_claim_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims, charged and benefit money per service date."""
    claims = _current_images(spark, tables_dir, CLAIM_FEED)
    zero = F.lit(0).cast("decimal(18,2)")
    return claims.groupBy(map_value(F.col("data"), "SERVICE_DATE").alias("service_date")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(decimal_amount(map_value(F.col("data"), "CHARGED_AMOUNT"), 38, 6)).cast("decimal(18,2)"), zero).alias("charged"),
        F.coalesce(F.sum(decimal_amount(map_value(F.col("data"), "BENEFIT_AMOUNT"), 38, 6)).cast("decimal(18,2)"), zero).alias("benefit"))


def cdc_member_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current member with live policies, live claims and total benefit."""
    members = _current_images(spark, tables_dir, MEMBER_FEED).select(F.col("_key").alias("MEMBER_ID"))
    pol = _current_images(spark, tables_dir, POLICY_FEED).groupBy(
        map_value(F.col("data"), "MEMBER_ID").alias("MEMBER_ID")).agg(F.count(F.lit(1)).alias("policies"))
    clm = _current_images(spark, tables_dir, CLAIM_FEED).groupBy(
        map_value(F.col("data"), "MEMBER_ID").alias("MEMBER_ID")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(decimal_amount(map_value(F.col("data"), "BENEFIT_AMOUNT"), 38, 6)).alias("benefit"))
    j = members.join(pol, "MEMBER_ID", "left").join(clm, "MEMBER_ID", "left")
    return j.select("MEMBER_ID", F.coalesce("policies", F.lit(0)).cast("long").alias("policies"),
                    F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
                    F.coalesce(F.col("benefit").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")).alias("benefit"))


# ---------------------------------------------------------------- monitoring

def cdc_change_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes and distinct transactions per commit hour, source table and operation."""
    ch = common.changes(spark, tables_dir)
    return ch.groupBy(F.date_trunc("hour", "commit_time").alias("commit_hour"), "source_table", "operation") \
        .agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("transactionId").alias("transactions"))


def cdc_transaction_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source transaction: changes, tables touched, commit range and deletes."""
    ch = common.changes(spark, tables_dir).where(F.col("transactionId").isNotNull())
    return ch.groupBy(F.col("transactionId").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("source_table").alias("tables"),
        F.min("commit_time").alias("first_commit"), F.max("commit_time").alias("last_commit"),
        F.count(F.when(F.col("operation") == "DELETE", 1)).alias("deletes"))


def _keyed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of configured tables with ``feed_pos`` and ``key_value`` (first column's text)."""
    routes = catalog.feed_table(common.feed_catalog(spark, tables_dir))
    routed = cdc.route_by_source(common.changes(spark, tables_dir), routes)
    return routed.withColumn("key_value", map_value(F.col("data"), F.element_at("columns", 1)))


def cdc_hot_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The source rows that change most often, across all configured tables."""
    counts = _keyed_changes(spark, tables_dir).groupBy("feed_pos", "key_value") \
        .agg(F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col("feed_pos").asc(), F.col("key_value").asc_nulls_first()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "feed_pos", "key_value", "changes")


def cdc_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data keys no feed column names, and configured columns no data image holds."""
    routed = cdc.route(common.changes(spark, tables_dir), catalog.routing_table(common.feed_catalog(spark, tables_dir)))
    seen = routed.select("feed_pos", F.explode(F.array_distinct(F.map_keys("data"))).alias("column_name")) \
        .where(F.col("column_name") != "schema_table") \
        .groupBy("feed_pos", "column_name").agg(F.count(F.lit(1)).alias("images"))
    configured = catalog.catalog_columns(common.feed_catalog(spark, tables_dir)).select(
        "feed_pos", F.col("columnName").alias("column_name"))
    fed = routed.select("feed_pos").distinct()
    unconfigured = seen.join(configured, ["feed_pos", "column_name"], "left_anti") \
        .select("feed_pos", "column_name", F.lit("unconfigured_in_data").alias("drift"), "images")
    not_seen = configured.join(fed, "feed_pos", "left_semi").join(seen, ["feed_pos", "column_name"], "left_anti") \
        .select("feed_pos", "column_name", F.lit("configured_not_seen").alias("drift"),
                F.lit(0).cast("long").alias("images"))
    return unconfigured.unionByName(not_seen)


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data messages once per capture record, with enqueue-minus-commit lag in seconds."""
    dm = common.data_messages(spark, tables_dir).dropDuplicates(["capture_file", "SequenceNumber"])
    enq = paths.enqueued_time("EnqueuedTimeUtc")
    com = paths.commit_time("msg_timestamp")
    lag = (F.unix_micros(enq) - F.unix_micros(com)) / F.lit(1_000_000.0)
    return dm.select(cdc.source_table().alias("source_table"), enq.alias("enqueued"), lag.alias("lag"))


def cdc_replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-enqueue delay per source table and enqueue day."""
    return _lags(spark, tables_dir).groupBy("source_table", F.to_date("enqueued").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"), F.count(F.when(F.col("lag") > 900, 1)).alias("backlog_records"))


def cdc_approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail replication delay per source table from a bounded-memory quantile summary."""
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = _lags(spark, tables_dir).where(F.col("lag").isNotNull()).groupBy("source_table") \
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select("source_table", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def cdc_volume_anomalies(spark: SparkSession, tables_dir: str, first_hour: str = "2023-12-30 00:00:00",
                         hours: int = 96, threshold: float = 3.0) -> DataFrame:
    """Hours whose change count is more than ``threshold`` standard deviations from the table's mean.

    Mean and population deviation are over all ``hours`` hours from ``first_hour``, hours
    without changes counting 0; they come from sums over the hours that have changes, so no
    grid of empty hours is built.
    """
    start = _dt.datetime.strptime(first_hour, "%Y-%m-%d %H:%M:%S")
    end = start + _dt.timedelta(hours=hours)
    counts = (common.changes(spark, tables_dir)
              .withColumn("hour", F.date_trunc("hour", "commit_time"))
              .where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
              .groupBy("source_table", "hour").agg(F.count(F.lit(1)).alias("changes")))
    per_table = Window.partitionBy("source_table")
    mean = F.sum("changes").over(per_table) / F.lit(float(hours))
    mean_sq = F.sum(F.col("changes") * F.col("changes")).over(per_table) / F.lit(float(hours))
    stats = counts.withColumn("mean", mean).withColumn(
        "stddev", F.sqrt(F.greatest(mean_sq - F.col("mean") * F.col("mean"), F.lit(0.0))))
    return stats.where((F.col("stddev") > 0) & (F.abs(F.col("changes") - F.col("mean")) > threshold * F.col("stddev"))) \
        .select("source_table", "hour", "changes", "mean", "stddev",
                ((F.col("changes") - F.col("mean")) / F.col("stddev")).alias("z"))


def cdc_out_of_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose change is older than one already delivered earlier in their partition."""
    dm = common.data_messages(spark, tables_dir).withColumn(
        "partition_id", paths.partition_id("capture_file")).dropDuplicates(["partition_id", "SequenceNumber"])
    prior = sequences.max_before(dm.select("partition_id", "SequenceNumber", "changeSequence", "schema_table"),
                                 ["partition_id"], ["SequenceNumber"],
                                 sequences.sequence_chunk("SequenceNumber"), "changeSequence")
    return prior.where(F.col("changeSequence") < F.col("max_before")).select(
        "partition_id", "SequenceNumber", "changeSequence",
        F.col("max_before").alias("max_prior_change_sequence"), cdc.source_table().alias("source_table"))


def cdc_deleted_then_reinserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletes whose next change of the same key is an insert."""
    keyed = _keyed_changes(spark, tables_dir).select("feed_pos", "key_value", "changeSequence",
                                                     "operation", "commit_time")
    nxt = sequences.lead_within(keyed, ["feed_pos", "key_value"], ["changeSequence"],
                                sequences.text_prefix_chunk("changeSequence"), ["operation", "commit_time"])
    return nxt.where((F.col("operation") == "DELETE") & (F.col("next_operation") == "INSERT")) \
        .select("feed_pos", "key_value", F.col("commit_time").alias("deleted_at"),
                F.col("next_commit_time").alias("reinserted_at"))


REFRESH_COMPARED = ("PRODUCT_NAME", "COVER_TYPE", "COVER_LEVEL", "MONTHLY_BASE_PREMIUM", "EFFECTIVE_FROM")


def reload_loads(reloads: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Numbered loads of a table's reload messages: a gap above ``gap_seconds`` starts a new load.

    Returns one row per load (few per table): ``load_no``, ``load_start`` and ``next_start``.
    """
    times = reloads.select("commit_time").where("commit_time IS NOT NULL").distinct()
    nxt = sequences.lead_within(times.withColumn("_all", F.lit(1)), ["_all"], ["commit_time"],
                                F.date_trunc("day", "commit_time"), ["commit_time"])
    starts = nxt.where(F.col("position") == 1).select(F.col("commit_time").alias("load_start")).unionByName(
        nxt.where(F.unix_micros("next_commit_time") - F.unix_micros("commit_time") > gap_seconds * 1_000_000)
        .select(F.col("next_commit_time").alias("load_start")))
    w = Window.orderBy("load_start")
    return starts.select("load_start", F.row_number().over(w).alias("load_no"),
                         F.lead("load_start").over(w).alias("next_start"))


def cdc_refresh_diff(spark: SparkSession, tables_dir: str, table: str = "REF.PRODUCT",
                     key_column: str = "PRODUCT_CODE", compared: tuple[str, ...] = REFRESH_COMPARED) -> DataFrame:
    """Products added, removed or changed by each full reload compared with the previous one."""
    ch = common.changes(spark, tables_dir)
    reloads = ch.where((F.col("operation") == "REFRESH") & (F.col("source_table") == table))
    loads = broadcast_if_small(reload_loads(reloads), 10_000)
    cond = (reloads["commit_time"] >= loads["load_start"]) & (
        loads["next_start"].isNull() | (reloads["commit_time"] < loads["next_start"]))
    tagged = reloads.join(loads, cond).withColumn("key", map_value(F.col("data"), key_column))
    images = tagged.groupBy("load_no", "load_start", "key").agg(
        F.max_by(F.col("data"), F.col("changeSequence")).alias("data"))
    vals = images.select("load_no", "load_start", "key",
                         F.struct(*[map_value(F.col("data"), c).alias(c) for c in compared]).alias("v"))
    cur = vals.alias("cur")
    prev = vals.select((F.col("load_no") + 1).alias("load_no"), "key", F.col("v").alias("pv")).alias("prev")
    starts = loads.select("load_no", "load_start").where("load_no > 1")
    j = cur.join(prev, ["load_no", "key"], "full_outer").where("load_no > 1").drop("load_start") \
        .join(starts, "load_no")
    change = (F.when(F.col("pv").isNull(), F.lit("added")).when(F.col("v").isNull(), F.lit("removed"))
              .when(~F.col("v").eqNullSafe(F.col("pv")), F.lit("changed")))
    return j.select("load_start", F.col("key").alias("product_code"), change.alias("change")) \
        .where("change IS NOT NULL")
