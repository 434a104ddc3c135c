"""Reports over the clickstream archive: key quality, visits, funnels, products and traffic.

Unless a report says otherwise, an *event* is a JSON-object body with a string ``event_uuid``,
counted once per ``event_uuid`` (retries and copies share it); its time is ``event_timestamp``
(ISO-8601, UTC). A *session* is a pair of non-empty string ``ut.visitor_id`` and
``ut.session_id``: session ids repeat across visitors, so both identify it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from capturelake.functions import jsonvalues as jv
from capturelake.functions.names import clean_name_col, clean_names
from capturelake.functions.paths import enqueued_time
from capturelake.operators import events, sequences
from capturelake.operators.small import broadcast_if_small
from capturelake.plans import common
from capturelake.session import checkpoint_root

SESSION = ["visitor_id", "session_id"]


def _sessioned(df: DataFrame) -> DataFrame:
    return df.where(events.non_empty("visitor_id") & events.non_empty("session_id"))


# ---------------------------------------------------------------- keys and values

def event_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of three dotted top-level keys, without defaulting."""
    p = events.with_written(common.web_parsed(spark, tables_dir))
    return p.select("capture_file", "SequenceNumber",
                    events.text_of("dom.title").alias("dom_title"),
                    events.text_of("dom.url").alias("dom_url"),
                    events.text_of("ut.visitor_id").alias("ut_visitor_id"))


DEFAULTED_KEYS = ("event_category", "event_label", "logged_in_state", "dom.viewport_height", "page_type")


def event_default(spark: SparkSession, tables_dir: str, marker: str = jv.EVENT_MARKER) -> DataFrame:
    """Five keys with the marker for missing or falsy values."""
    p = events.with_written(common.web_parsed(spark, tables_dir))
    names = clean_names(list(DEFAULTED_KEYS))
    return p.select("capture_file", "SequenceNumber",
                    *[events.default_value(k, marker).alias(n) for k, n in zip(DEFAULTED_KEYS, names)])


def event_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The untouched message text of each JSON-object event."""
    p = events.objects(common.web_parsed(spark, tables_dir))
    return p.select("capture_file", "SequenceNumber", F.col("body").alias("fullmsg"))


def _key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = events.top_level_keys(common.web_parsed(spark, tables_dir))
    return keys.groupBy("raw_key").agg(F.count(F.lit(1)).alias("records"),
                                       F.min(enqueued_time("EnqueuedTimeUtc")).alias("first_seen"))


def sanitize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key with its table-safe name, whether it is listed and whether it collides."""
    keys = _key_records(spark, tables_dir)
    listed = F.col("raw_key").isin(*events.listed_keys())
    clean = clean_name_col(F.col("raw_key"))
    named = keys.select("raw_key", clean.alias("clean_key"), listed.alias("listed"), "records")
    same = F.count(F.lit(1)).over(Window.partitionBy(F.lower("clean_key")))
    return named.select("raw_key", "clean_key", "listed", (same > 1).alias("collides"), "records")


def event_unlisted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that arrive but are not kept as columns, with record counts and first enqueue time."""
    return _key_records(spark, tables_dir).where(~F.col("raw_key").isin(*events.listed_keys()))


def event_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records whose value of each listed key would be the marker."""
    p = events.objects(common.web_parsed(spark, tables_dir))
    keys = events.listed_keys()
    names = clean_names(list(events.EVENT_KEYS))
    counts = p.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count(F.when(jv.is_falsy(events.key(k)), 1)).alias(f"k{i}") for i, k in enumerate(keys)])
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"k{i}").alias("nv_rows"))
                                for i, n in enumerate(names)]))
    return counts.select("rows", stack.alias("s")).select(
        "s.column_name", "rows", "s.nv_rows", (F.col("s.nv_rows") / F.col("rows")).alias("nv_share"))


def json_infer(spark: SparkSession, tables_dir: str, slice_time: str = "2024-01-01 10:00:00",
               depth: str = "hour") -> DataFrame:
    """Column types one slice's flattened events would get from their JSON values.

    A column without any value, as in an empty slice, is a string.
    """
    from capturelake.sources import capture
    p = events.objects(events.parse_events(capture.slice_rows(common.web_capture(spark, tables_dir), slice_time, depth)))
    keys = events.listed_keys()
    names = clean_names(list(events.EVENT_KEYS))

    def kind(v):
        k = jv.variant_kind(v)
        return (F.when(jv.is_falsy(v), F.lit("string"))
                .when(k == "STRING", F.lit("string")).when(k == "BOOLEAN", F.lit("boolean"))
                .when(k.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("bigint"))
                # Whole numbers of up to 18 digits are BIGINT, so a shorter whole decimal was written like 100.0.
                .when(k.rlike(r"^DECIMAL\((?:19|[23][0-9]),0\)$"), F.lit("bigint"))
                .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), F.lit("double"))
                .when(k.startswith("OBJECT"), F.lit("struct")).when(k.startswith("ARRAY"), F.lit("array"))
                .otherwise(F.lit("string")))
    per_value = p.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), kind(events.key(k)).alias("kind"))
                                             for k, n in zip(keys, names)])).alias("s")).select("s.*")
    kinds = per_value.groupBy("column_name").agg(F.collect_set("kind").alias("kinds"))
    numeric = F.forall("kinds", lambda x: x.isin("bigint", "double"))
    inferred = (F.when(F.array_contains("kinds", "string") | (F.size("kinds") == 0), F.lit("string"))
                .when(F.size("kinds") == 1, F.element_at("kinds", 1))
                .when(numeric, F.lit("double")).otherwise(F.lit("string")))
    columns = spark.createDataFrame([(n,) for n in events.event_columns()], "column_name string")
    return columns.join(kinds.select("column_name", inferred.alias("inferred_type")), "column_name", "left") \
        .select("column_name", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type"))


# ---------------------------------------------------------------- visitors and visits

def event_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, visitors, sessions and logged-in visitors."""
    ev = common.distinct_web_events(spark, tables_dir)
    v = F.when(events.non_empty("visitor_id"), F.col("visitor_id"))
    sess = F.when(events.non_empty("visitor_id") & events.non_empty("session_id"),
                  F.struct("visitor_id", "session_id"))
    return ev.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(v).alias("visitors"),
        F.countDistinct(sess).alias("sessions"),
        F.countDistinct(F.when(F.col("logged_in"), v)).alias("logged_in_visitors")
    ).where("day IS NOT NULL")


def _page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.distinct_web_events(spark, tables_dir).where(F.col("event_name") == "view")


def event_top_pages(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most viewed page paths of each day (ties by path, binary order)."""
    pv = _page_views(spark, tables_dir).where(events.non_empty("pathname"))
    counts = pv.groupBy(F.to_date("event_time").alias("day"), "pathname").agg(F.count(F.lit(1)).alias("views"))
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("pathname").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top) \
        .select("day", "rank", "pathname", "views")


def event_page_hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views by the first two hierarchy levels, with subtotals and a grand total."""
    pv = _page_views(spark, tables_dir).where(F.col("page_name_hier").isNotNull())
    parts = F.split("page_name_hier", ":")
    lv = pv.select(F.trim(parts[0]).alias("level1"),
                   F.trim(F.try_element_at(parts, F.lit(2))).alias("level2"))
    r = lv.rollup("level1", "level2").agg(F.count(F.lit(1)).alias("views"),
                                          F.grouping_id().alias("gid"))
    return r.select("level1", "level2", F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
                    .otherwise(2).cast("int").alias("grouping_level"), "views")


def event_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit: start, end, events, page views and whether it ended in a join."""
    ev = _sessioned(common.distinct_web_events(spark, tables_dir))
    return ev.groupBy(*SESSION).agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("event_name") == "view", 1)).alias("page_views"),
        F.max(F.coalesce(F.col("event_name") == "join_submit", F.lit(False))).alias("converted"))


FUNNEL_STEPS = ((0, "session"), (1, "product_view"), (2, "quote_complete"), (3, "join_submit"))


def event_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day that view a product, then complete a quote, then submit a join, in order.

    Each step's earliest qualifying time is found with grouped minimums over the session's
    events, joined back once per step, so no session is held in one task.
    """
    ev = _sessioned(common.distinct_web_events(spark, tables_dir)).select(*SESSION, "event_time", "event_name", "page_type")
    first = ev.groupBy(*SESSION).agg(
        F.min("event_time").alias("first_event"),
        F.min(F.when((F.col("event_name") == "view") & (F.col("page_type") == "product"), F.col("event_time"))).alias("t1"))
    s2 = ev.where(F.col("event_name") == "quote_complete").join(first.select(*SESSION, "t1"), SESSION) \
        .where(F.col("event_time") >= F.col("t1")).groupBy(*SESSION).agg(F.min("event_time").alias("t2"))
    s3 = ev.where(F.col("event_name") == "join_submit").join(s2, SESSION) \
        .where(F.col("event_time") >= F.col("t2")).groupBy(*SESSION).agg(F.min("event_time").alias("t3"))
    sess = first.join(s2, SESSION, "left").join(s3, SESSION, "left").withColumn("day", F.to_date("first_event"))
    daily = sess.groupBy("day").agg(
        F.count(F.lit(1)).alias("s0"), F.count("t1").alias("s1"), F.count("t2").alias("s2"),
        F.count("t3").alias("s3"))
    steps = F.explode(F.array(*[F.struct(F.lit(i).cast("int").alias("step"), F.lit(n).alias("step_name"),
                                         F.col(f"s{i}").alias("sessions")) for i, n in FUNNEL_STEPS]))
    return daily.where("day IS NOT NULL").select("day", steps.alias("s")).select("day", "s.*")


def _products(ev: DataFrame) -> DataFrame:
    """Events with ``product_id`` per product they name (hospital and extras each count)."""
    ids = F.array_distinct(F.filter(F.array(
        F.upper(F.trim("hospital_product_id")), F.upper(F.trim("ancilliary_product_id"))),
        lambda x: x.isNotNull() & (x != "")))
    return ev.select("*", F.explode(ids).alias("product_id"))


def event_product_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, distinct visitors, completed quotes and joins per insurance product."""
    ev = _products(common.distinct_web_events(spark, tables_dir))
    return ev.groupBy("product_id").agg(
        F.count(F.when(F.col("event_name") == "view", 1)).alias("views"),
        F.countDistinct(F.when(events.non_empty("visitor_id"), F.col("visitor_id"))).alias("visitors"),
        F.count(F.when(F.col("event_name") == "quote_complete", 1)).alias("quotes"),
        F.count(F.when(F.col("event_name") == "join_submit", 1)).alias("joins"))


def event_campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joins credited to the campaigns that each visitor touched last and first before, with touches and visitors.

    A touch is an event whose page address names a campaign; joins without an earlier touch go to '(none)'.
    Visitors are split along time, so one with very many events is spread over tasks.
    """
    checkpoint_root(spark)
    campaign = F.nullif(F.regexp_extract("query_string", "(?:^|&)utm_campaign=([^&]*)", 1), F.lit(""))
    joined = F.col("event_name").eqNullSafe("join_submit")
    seen = common.distinct_web_events(spark, tables_dir).where(events.non_empty("visitor_id")).select(
        "visitor_id", "event_time", "event_uuid", campaign.alias("campaign"), joined.alias("joined")) \
        .where("joined or campaign is not null") \
        .withColumn("touch", F.when(F.col("campaign").isNotNull(), F.struct("event_time", "event_uuid", "campaign"))).checkpoint()
    earlier = sequences.max_before(seen, ["visitor_id"], ["event_time", "event_uuid"], sequences.hour_chunk("event_time"), "touch")
    last = F.coalesce("touch", "max_before")["campaign"]
    # Joins are counted per visitor and campaign before they meet the visitor's first touch.
    credited = earlier.where("joined").groupBy("visitor_id", last.alias("last")).agg(F.count("*").alias("joins"))
    first = seen.groupBy("visitor_id").agg(F.min("touch")["campaign"].alias("first"))
    both = credited.join(first, "visitor_id").withColumn("first", F.when(F.col("last").isNotNull(), F.col("first")))
    none, zero = F.lit("(none)"), F.lit(0).cast("long")
    touches = seen.where("campaign is not null").groupBy("campaign", "visitor_id").agg(F.count("*").alias("n")) \
        .groupBy("campaign").agg(F.sum("n").alias("touches"), F.count("*").alias("visitors"))
    parts = [touches.select("campaign", "touches", "visitors", zero.alias("last_touch_joins"), zero.alias("first_touch_joins"))]
    for credit in ("last", "first"):
        counts = [F.col("joins").alias(f"{c}_touch_joins") if c == credit else zero.alias(f"{c}_touch_joins") for c in ("last", "first")]
        parts.append(both.select(F.coalesce(credit, none).alias("campaign"), zero.alias("touches"), zero.alias("visitors"), *counts))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("campaign").agg(
        *[F.sum(c).alias(c) for c in ("touches", "visitors", "last_touch_joins", "first_touch_joins")])


def event_referrer_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views and visitors per referring host."""
    pv = _page_views(spark, tables_dir)
    host = F.lower(F.regexp_extract("referrer", r"://([^/?#:]*)", 1))
    has = F.col("referrer").isNotNull() & F.col("referrer").contains("://")
    ref = pv.withColumn("referrer_host", F.when(has, host).otherwise(F.lit("(none)")))
    return ref.groupBy("referrer_host").agg(
        F.count(F.lit(1)).alias("views"),
        F.countDistinct(F.when(events.non_empty("visitor_id"), F.col("visitor_id"))).alias("visitors"))


def event_heavy_visitors(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Visitors producing more than ``share`` of all events with a visitor."""
    ev = common.distinct_web_events(spark, tables_dir).where(events.non_empty("visitor_id"))
    per = ev.groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_agent").alias("user_agents"),
        F.countDistinct(F.when(events.non_empty("session_id"), F.col("session_id"))).alias("sessions"))
    total = ev.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("events") > total * share).select(
        "visitor_id", "events", (F.col("events") / total).alias("share"), "user_agents", "sessions")


def event_logged_in_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of events from logged-in members per day and channel."""
    ev = common.distinct_web_events(spark, tables_dir)
    ch = F.when(events.non_empty("channel"), F.col("channel")).otherwise(F.lit("(none)"))
    return ev.groupBy(F.to_date("event_time").alias("day"), ch.alias("channel")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("logged_in"), 1)).alias("logged_in_events")
    ).where("day IS NOT NULL").withColumn("share", F.col("logged_in_events") / F.col("events"))


def event_time_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay from event time to broker enqueue per enqueue hour."""
    ev = common.web_events(spark, tables_dir).where(F.col("event_timestamp").isNotNull()) \
        .dropDuplicates(["capture_file", "SequenceNumber"])
    enq = enqueued_time("EnqueuedTimeUtc")
    lag = (F.unix_micros(enq) - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    t = ev.select(F.date_trunc("hour", enq).alias("enqueue_hour"), lag.alias("lag"))
    return t.groupBy("enqueue_hour").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("lag") > 3600, 1)).alias("late_records"),
        F.max("lag").alias("max_lag_seconds"), F.count(F.when(F.col("lag") < 0, 1)).alias("early_records"))


def event_viewport_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views by channel and screen width."""
    pv = _page_views(spark, tables_dir)
    ch = F.when(F.col("channel").isNotNull(), F.col("channel")).otherwise(F.lit("(none)"))
    width = F.when(F.col("viewport_width") > 0, F.col("viewport_width"))
    return pv.groupBy(ch.alias("channel"), width.alias("width")).agg(F.count(F.lit(1)).alias("views"))


def event_member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices, visits, events and visit range per logged-in member identity."""
    ev = common.distinct_web_events(spark, tables_dir).where(events.non_empty("member_id_hash"))
    v = F.when(events.non_empty("visitor_id"), F.col("visitor_id"))
    sess = F.when(events.non_empty("visitor_id") & events.non_empty("session_id"), F.struct(*SESSION))
    return ev.groupBy("member_id_hash").agg(
        F.countDistinct(v).alias("visitors"), F.countDistinct(sess).alias("sessions"),
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.when((F.col("event_name") == "view") & (F.col("page_type") == "claim"), 1)).alias("claim_views"))


def event_page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between page types within visits, counted by pair."""
    pv = _sessioned(_page_views(spark, tables_dir)).where(F.col("page_type").isNotNull()) \
        .select(*SESSION, "event_time", "event_uuid", "page_type")
    nxt = sequences.lead_within(pv, SESSION, ["event_time", "event_uuid"], sequences.hour_chunk("event_time"),
                                ["page_type"])
    moves = nxt.where("has_next").select(*SESSION, F.col("page_type").alias("from_page"),
                                         F.col("next_page_type").alias("to_page"))
    return moves.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct(*SESSION).alias("sessions"))


# ---------------------------------------------------------------- sketches

def event_approx_distinct_visitors(spark: SparkSession, tables_dir: str, lg_entries: int = 14) -> DataFrame:
    """Daily distinct visitors from a theta sketch: exact below 2**lg_entries visitors per day."""
    ev = common.distinct_web_events(spark, tables_dir)
    v = F.when(events.non_empty("visitor_id"), F.col("visitor_id"))
    agg = ev.groupBy(F.to_date("event_time").alias("day")).agg(F.theta_sketch_agg(v, lg_entries).alias("sk"))
    return agg.where("day IS NOT NULL").select("day", F.theta_sketch_estimate("sk").cast("long").alias("visitors_approx"))


def event_approx_top_pages(spark: SparkSession, tables_dir: str, support: float = 0.005) -> DataFrame:
    """Page paths with at least ``support`` of all page views, found with bounded memory.

    A frequent-items summary (at most ``1/support`` counters per task, merged) names every path
    at or above the support; the candidates, a bounded set, are then counted exactly with a
    broadcast semi-join, and those at or above the support are reported.
    """
    pv = _page_views(spark, tables_dir).where(events.non_empty("pathname")).select("pathname")
    cands = pv.stat.freqItems(["pathname"], support).select(F.explode("pathname_freqItems").alias("pathname"))
    counted = pv.join(F.broadcast(cands), "pathname", "left_semi").groupBy("pathname") \
        .agg(F.count(F.lit(1)).alias("views_approx"))
    total = pv.select(F.count(F.lit(1))).scalar()
    return counted.where(F.col("views_approx") >= total * support).select("pathname", "views_approx")


# ---------------------------------------------------------------- identities

def event_identity_stitching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of browser visitors and member identities."""
    from capturelake.operators.graph import connected_components
    ev = common.web_events(spark, tables_dir).where(events.non_empty("visitor_id") & events.non_empty("member_id_hash"))
    edges = ev.select(F.concat(F.lit("v:"), "visitor_id").alias("src"),
                      F.concat(F.lit("m:"), "member_id_hash").alias("dst")).distinct()
    comp = connected_components(spark, edges)
    nodes = comp.select("node", "component",
                        F.when(F.col("node").startswith("v:"), F.expr("substring(node, 3)")).alias("visitor_id"),
                        F.col("node").startswith("m:").alias("is_member"))
    groups = nodes.groupBy("component").agg(
        F.min("visitor_id").alias("group_id"), F.count("visitor_id").alias("group_visitors"),
        F.count(F.when(F.col("is_member"), 1)).alias("group_members"))
    return nodes.where(F.col("visitor_id").isNotNull()).join(groups, "component") \
        .select("visitor_id", "group_id", "group_visitors", "group_members")


# ---------------------------------------------------------------- enrichment

def event_product_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product events with the reference name and price valid at the event time.

    As-of join: each event meets the reference images of its product (a handful of reloads per
    product) on an equi-join, and the latest image at or before the event wins per event.
    """
    from capturelake.functions.jsonvalues import map_value
    from capturelake.functions.paths import commit_time
    from capturelake.operators import cdc
    ev = common.distinct_web_events(spark, tables_dir)
    pid = F.coalesce(F.when(events.non_empty("hospital_product_id"), F.col("hospital_product_id")),
                     F.when(events.non_empty("ancilliary_product_id"), F.col("ancilliary_product_id")))
    prods = ev.select("event_uuid", "event_time", F.upper(F.trim(pid)).alias("product_id")) \
        .where(F.col("product_id").isNotNull() & (F.col("product_id") != ""))
    ref = common.data_messages(spark, tables_dir).where(
        (F.lower("schema_table") == "ref.product") & (F.col("operation") == "REFRESH"))
    images = ref.select(map_value(F.col("data"), "PRODUCT_CODE").alias("code"),
                        commit_time("msg_timestamp").alias("ref_time"), "changeSequence",
                        map_value(F.col("data"), "PRODUCT_NAME").alias("product_name"),
                        map_value(F.col("data"), "MONTHLY_BASE_PREMIUM").alias("monthly_base_premium"))
    cand = prods.join(images, (prods["product_id"] == images["code"]) & (images["ref_time"] <= prods["event_time"]), "left")
    best = cand.groupBy("event_uuid", "product_id").agg(
        F.max_by(F.struct("product_name", "monthly_base_premium", F.col("code").isNotNull().alias("matched")),
                 F.struct("ref_time", "changeSequence")).alias("b"))
    return best.select("event_uuid", "product_id", F.coalesce("b.matched", F.lit(False)).alias("matched"),
                       "b.product_name", "b.monthly_base_premium")
