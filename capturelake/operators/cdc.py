"""Change messages: envelope, routing and change-log rows.

A change message body is ``{"message": {"data": {...}, "beforeData": {...}, "headers": {...}}}``.
``data`` is the row after the change and names its table in ``schema_table``; ``beforeData`` is
the row before an update; ``headers`` carry the operation and four audit fields.

The body is parsed once into a typed envelope. Row images stay ``map<string,string>``, so a key
that is absent and a key that holds JSON null stay apart, and every value keeps its JSON text.
Routing joins messages with the (small, size-checked) catalog, and all feeds' change-log rows
come out of one pass as an ordered ``values`` array per row; each target then selects its part.

Change rules, per message routed to a feed:

* operation exactly ``DELETE``: the data image, flagged deleted;
* ``UPDATE`` on a feed that tracks a business date, when the date's text differs between the
  images (NULL equals only NULL): the data image live, plus the before image flagged deleted to
  cancel the row under its old date; both rows share the audit values;
* anything else (``INSERT``, ``REFRESH``, ``delete`` in lower case, ...): the data image, live.

An ``UPDATE`` on such a feed whose before image is not an object or lacks the date, or whose
data image lacks it, cannot be expanded safely; it is set aside as a bad row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.functions.jsonvalues import (MISSING_MARKER, decimals_marked, decimals_restored, has_decimals, image_value,
                                              map_has, map_value)
from capturelake.operators.decode import CORRUPT, STRICT_JSON, body_status, parsed_once
from capturelake.operators.small import broadcast_if_small

HEADER_FIELDS = ("operation", "changeSequence", "timestamp", "streamPosition", "transactionId")
IMAGE = T.MapType(T.StringType(), T.StringType())
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("message", T.StructType([
        T.StructField("data", IMAGE),
        T.StructField("beforeData", IMAGE),
        T.StructField("headers", T.StructType([T.StructField(h, T.StringType()) for h in HEADER_FIELDS])),
    ])),
    T.StructField(CORRUPT, T.StringType()),
])
AUDIT_COLUMNS = ("isDeleted", "audit_eventhub_SequenceNumber", "audit_eventhub_Offset",
                 "audit_eventhub_EnqueuedTimeUtc", "audit_msg_operation", "audit_msg_changeSequence",
                 "audit_msg_timestamp", "audit_msg_streamPosition", "audit_msg_transactionId")
CAPTURE_FIELDS = ("capture_file", "SequenceNumber", "Offset", "EnqueuedTimeUtc")


def parse_envelope(capture: DataFrame, keep_body: bool = False, keep_digest: bool = False) -> DataFrame:
    """Every capture record with its body status and envelope fields (NULL where absent).

    Columns: capture fields, ``body_status``, ``data`` (image map), ``schema_table``,
    ``before_image`` (image map; NULL unless ``beforeData`` is an object), the five header fields (``timestamp`` as
    ``msg_timestamp``) and ``has_before_data``; on request the text ``body`` and ``body_digest``, the SHA-256 of its bytes.
    """
    text = F.col("Body").cast("string")
    texts = capture.select(*CAPTURE_FIELDS, "Body", text.alias("body_text"), has_decimals(text).alias("decimals"))
    readable = F.when(F.col("decimals"), decimals_marked(F.col("body_text"))).otherwise(F.col("body_text"))
    staged = texts.select("*", parsed_once(env=F.from_json(readable, ENVELOPE_SCHEMA, STRICT_JSON)))

    def image(name: str) -> Column:
        found = F.col(f"env.message.{name}")
        return F.when(F.col("decimals"), F.transform_values(found, lambda _, v: decimals_restored(v))).otherwise(found)

    def head(name: str) -> Column:
        found = F.col(f"env.message.headers.{name}")
        return F.when(F.col("decimals"), decimals_restored(found)).otherwise(found)

    data, before = image("data"), image("beforeData")
    heads = [head(h).alias("msg_timestamp" if h == "timestamp" else h) for h in HEADER_FIELDS]
    extra = [F.col("body_text").alias("body")] * keep_body + [F.sha2("Body", 256).alias("body_digest")] * keep_digest
    return staged.select(
        *CAPTURE_FIELDS, *extra,
        body_status(F.col("Body"), F.col("body_text"), F.col("env")).alias("body_status"),
        data.alias("data"), map_value(F.col("env.message.data"), "schema_table").alias("schema_table"),
        before.alias("before_image"), *heads,
        F.col("env.message.beforeData").isNotNull().alias("has_before_data"))


def is_data_message() -> Column:
    return ((F.col("body_status") == "object") & F.col("schema_table").isNotNull()
            & F.col("operation").isNotNull())


def data_messages(envelope: DataFrame) -> DataFrame:
    """Messages that carry a table and an operation; everything else is not a data message."""
    return envelope.filter(is_data_message())


def source_table(col: str = "schema_table") -> Column:
    """Normalised source table name: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(col)))


def distinct_changes(messages: DataFrame) -> DataFrame:
    """One message per change: producer retries and re-landed copies share a changeSequence."""
    return messages.dropDuplicates(["changeSequence"])


def route(messages: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the feed of each message: the first feed whose source equals its table, ignoring case."""
    r = broadcast_if_small(routes)
    return messages.join(r, F.lower(messages["schema_table"]) == r["route_key"], how).drop("route_key")


def route_by_source(messages: DataFrame, routes: DataFrame, how: str = "inner") -> DataFrame:
    """Like :func:`route`, matching the trimmed, upper-cased table name."""
    keyed = routes.drop("route_key").withColumn("route_key", F.upper(F.trim("sourceTableName")))
    fields = [F.col(c) for c in keyed.columns if c != "route_key"]
    first = keyed.groupBy("route_key").agg(F.min_by(F.struct(*fields), F.col("feed_pos")).alias("f")) \
        .select("route_key", "f.*")
    r = broadcast_if_small(first)
    return messages.join(r, source_table() == r["route_key"], how).drop("route_key")


def with_change_flags(routed: DataFrame) -> DataFrame:
    """Add ``bad`` (with ``bad_reason``), ``moved`` and ``before`` to routed messages."""
    op = F.col("operation")
    bd = F.col("business_date")
    tracked = (op == "UPDATE") & bd.isNotNull()
    df = routed.withColumn("before", F.when(tracked, F.col("before_image"))).drop("before_image")
    data_has = F.coalesce(map_has(F.col("data"), bd), F.lit(False))
    before_has = F.coalesce(map_has(F.col("before"), bd), F.lit(False))
    reason = (F.when(~tracked, F.lit(None))
              .when(~F.col("has_before_data"), F.lit("before_image_not_object"))
              .when(~before_has, F.lit("before_image_lacks_business_date"))
              .when(~data_has, F.lit("data_image_lacks_business_date")))
    moved = tracked & reason.isNull() & ~map_value(F.col("data"), bd).eqNullSafe(
        map_value(F.col("before"), bd))
    return df.withColumn("bad_reason", reason).withColumn("bad", reason.isNotNull()) \
        .withColumn("moved", F.coalesce(moved, F.lit(False)))


def expand_changes(flagged: DataFrame, marker: str = MISSING_MARKER) -> DataFrame:
    """Change-log rows of good routed messages, with values in catalog column order.

    Columns: feed fields, capture fields, ``values`` (array of text in column order),
    ``is_move_row`` and the nine audit columns.
    """
    good = flagged.filter(~F.col("bad"))
    is_delete = F.col("operation") == "DELETE"
    images = F.when(
        F.col("moved"),
        F.array(F.struct(F.col("data").alias("img"), F.lit(False).alias("deleted"), F.lit(False).alias("mv")),
                F.struct(F.col("before").alias("img"), F.lit(True).alias("deleted"), F.lit(True).alias("mv"))),
    ).otherwise(F.array(F.struct(F.col("data").alias("img"), is_delete.alias("deleted"), F.lit(False).alias("mv"))))
    keep = [c for c in ("feed_pos", "targetSourceImageTable", "sourceTableName", "columns") if c in good.columns]
    exploded = good.select(*keep, *CAPTURE_FIELDS, *[c for c in HEADER_FIELDS if c != "timestamp"],
                           "msg_timestamp", F.inline(images))
    audits = [
        F.col("deleted").cast("string").alias("isDeleted"),
        F.col("SequenceNumber").cast("string").alias("audit_eventhub_SequenceNumber"),
        F.col("Offset").alias("audit_eventhub_Offset"),
        F.col("EnqueuedTimeUtc").alias("audit_eventhub_EnqueuedTimeUtc"),
        F.col("operation").alias("audit_msg_operation"),
        F.col("changeSequence").alias("audit_msg_changeSequence"),
        F.col("msg_timestamp").alias("audit_msg_timestamp"),
        F.col("streamPosition").alias("audit_msg_streamPosition"),
        F.col("transactionId").alias("audit_msg_transactionId"),
    ]
    values = F.transform("columns", lambda c: image_value(F.col("img"), c, marker))
    return exploded.select(*[c for c in keep if c != "columns"], *CAPTURE_FIELDS,
                           values.alias("values"), F.col("mv").alias("is_move_row"), *audits)


def feed_rows(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One feed's change-log layout: configured columns, then ``isDeleted`` and the audit columns."""
    return rows.select(*[F.col("values")[i].alias(c) for i, c in enumerate(columns)], *AUDIT_COLUMNS)


def quarantine_bodies(envelope: DataFrame) -> DataFrame:
    """Records whose body is not a JSON object, with capture fields and the reason."""
    return envelope.filter(F.col("body_status") != "object").select(
        *CAPTURE_FIELDS, F.col("body_status").alias("reason"))


def quarantine_rows(flagged: DataFrame, values: tuple[str, ...] = ()) -> DataFrame:
    """Routed messages set aside as bad rows, with capture fields, the reason and any named values of the data image."""
    return flagged.filter(F.col("bad")).select(
        "feed_pos", "targetSourceImageTable", *CAPTURE_FIELDS, "schema_table", "operation",
        "changeSequence", F.col("bad_reason").alias("reason"), *[map_value(F.col("data"), v).alias(v) for v in values])
