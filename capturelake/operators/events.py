"""Clickstream events: literal keys, defaults and the wide event table.

An event body is one flat JSON object whose keys may contain dots and hyphens (``dom.url`` is one
key, not a path). The body is parsed once into a struct with one ``variant`` field per wanted
key, so nested objects under ``dom`` never match ``dom.title`` and every value keeps its JSON
type. The wide table keeps the listed keys under table-safe names, with the marker for values
that are missing or falsy, plus the untouched body as ``fullmsg``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capturelake.functions import jsonvalues as jv
from capturelake.functions.names import clean_names
from capturelake.functions.paths import iso_time
from capturelake.operators.decode import CORRUPT, STRICT_JSON, body_status, parsed_once

# The clickstream keys kept as columns of the event table, as the tag feed names them; the list
# has 48 entries and names event_name twice, which yields one column.
EVENT_KEYS = (
    "event_action", "event_category", "event_label", "event_name", "meta.viewport",
    "meta.format-detection", "meta.description", "meta.application-name",
    "meta.msapplication-TileColor", "meta.msapplication-TileImage", "dom.referrer", "dom.title",
    "dom.domain", "dom.query_string", "dom.hash", "dom.url", "dom.pathname",
    "dom.viewport_height", "dom.viewport_width", "ut.domain", "ut.version", "ut.event",
    "ut.session_id", "ut.account", "ut.profile", "ut.env", "ut.visitor_id", "page_name_hier",
    "page_name", "page_type", "user_agent", "ancilliary_cover_level",
    "ancilliary_product_description", "ancilliary_product_id", "hospital_cover_level",
    "hospital_product_description", "hospital_product_id", "cover_code", "cover_description",
    "cover_type", "member_id_hash", "suffix_id", "logged_in_state", "event_name", "channel",
    "site_server", "pre_start", "arrears_flag",
)
# Event identity and time, read for reports but not kept as columns.
IDENTITY_KEYS = ("event_uuid", "event_timestamp")
CAPTURE_FIELDS = ("capture_file", "SequenceNumber", "Offset", "EnqueuedTimeUtc")


def listed_keys(keys: tuple[str, ...] = EVENT_KEYS) -> list[str]:
    return list(dict.fromkeys(keys))


def event_columns(keys: tuple[str, ...] = EVENT_KEYS) -> list[str]:
    """Wide-table column names: the cleaned keys, then ``fullmsg``."""
    return clean_names(list(keys)) + ["fullmsg"]


def event_schema(keys: tuple[str, ...] = EVENT_KEYS) -> T.StructType:
    fields = listed_keys(keys) + [k for k in IDENTITY_KEYS if k not in keys]
    return T.StructType([T.StructField(k, T.VariantType()) for k in fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def parse_events(capture: DataFrame, keys: tuple[str, ...] = EVENT_KEYS) -> DataFrame:
    """Capture records with ``body`` text, ``body_status`` and the parsed key struct ``ev``."""
    text = F.col("Body").cast("string")
    staged = capture.select(*CAPTURE_FIELDS, "Body", text.alias("body_text"),
                            parsed_once(ev=F.from_json(text, event_schema(keys), STRICT_JSON)))
    return staged.select(*CAPTURE_FIELDS, F.col("body_text").alias("body"),
                         body_status(F.col("Body"), F.col("body_text"), F.col("ev")).alias("body_status"), "ev")


def with_written(parsed: DataFrame) -> DataFrame:
    """JSON-object events with ``written``, which :func:`text_of` and :func:`default_value` read: the text of each parsed key.

    Variants keep neither the text of every number nor the order of keys in an object, and taking a text out of one costs far
    more than reading it from the body.
    """
    body = F.col("body")
    keys = [name for name in parsed.schema["ev"].dataType.names if name != CORRUPT]
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys])

    # One list for all keys: a rule written out for every key makes code too long to be compiled.
    def texts(text: Column) -> Column:
        return F.transform(F.array(F.from_json(text, schema, STRICT_JSON)), lambda row: F.array(*[row.getField(k) for k in keys]))[0]

    read = F.when(jv.has_decimals(body), F.transform(texts(jv.decimals_marked(body)), jv.decimals_restored)).otherwise(texts(body))
    return objects(parsed).select("*", parsed_once(_texts=read)).select(
        *parsed.columns, F.struct(*[F.col("_texts")[i].alias(k) for i, k in enumerate(keys)]).alias("written"))


def key(name: str):
    return F.col("ev").getField(name)


def text_of(name: str) -> Column:
    """Text of a key's value as it stands in the body, containers compact; NULL when absent or JSON null."""
    return F.col("written").getField(name)


def default_value(name: str, marker: str = jv.EVENT_MARKER) -> Column:
    """Text of a key's value, with the marker for missing or falsy values."""
    text = text_of(name)
    return F.when(jv.looks_falsy(text) & jv.is_falsy_json(key(name)), F.lit(marker)).otherwise(F.coalesce(text, F.lit(marker)))


def objects(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("body_status") == "object")


def wide_rows(parsed: DataFrame, keys: tuple[str, ...] = EVENT_KEYS,
              marker: str = jv.EVENT_MARKER) -> DataFrame:
    """The wide event table rows of JSON-object bodies: one string column per listed key."""
    names = clean_names(list(keys))
    cols = [default_value(k, marker).alias(n) for k, n in zip(listed_keys(keys), names)]
    return with_written(parsed).select(*cols, F.col("body").alias("fullmsg"))


def wide_table(capture: DataFrame, keys: tuple[str, ...] = EVENT_KEYS,
               marker: str = jv.EVENT_MARKER) -> DataFrame:
    return wide_rows(parse_events(capture, keys), keys, marker)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Records whose body is not a JSON object, with capture fields and the reason."""
    return parsed.filter(F.col("body_status") != "object").select(
        *CAPTURE_FIELDS, F.col("body_status").alias("reason"))


def typed_events(parsed: DataFrame) -> DataFrame:
    """JSON-object events with typed fields for reports.

    Text fields are NULL unless the key holds a JSON string. ``logged_in`` is true only for JSON
    true; ``viewport_width`` only for a JSON integer.
    """
    s = jv.json_string
    return objects(parsed).select(
        *CAPTURE_FIELDS,
        s(key("event_uuid")).alias("event_uuid"),
        s(key("event_timestamp")).alias("event_timestamp"),
        iso_time(s(key("event_timestamp"))).alias("event_time"),
        s(key("event_name")).alias("event_name"),
        s(key("ut.visitor_id")).alias("visitor_id"),
        s(key("ut.session_id")).alias("session_id"),
        s(key("page_type")).alias("page_type"),
        s(key("dom.pathname")).alias("pathname"),
        s(key("dom.referrer")).alias("referrer"),
        s(key("dom.query_string")).alias("query_string"),
        s(key("page_name_hier")).alias("page_name_hier"),
        s(key("channel")).alias("channel"),
        s(key("member_id_hash")).alias("member_id_hash"),
        s(key("hospital_product_id")).alias("hospital_product_id"),
        s(key("ancilliary_product_id")).alias("ancilliary_product_id"),
        s(key("user_agent")).alias("user_agent"),
        jv.is_json_true(key("logged_in_state")).alias("logged_in"),
        F.when(jv.is_json_integer(key("dom.viewport_width")),
               key("dom.viewport_width").cast("bigint")).alias("viewport_width"),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with a string ``event_uuid``, each once: retries and copies share one body."""
    return events.filter(F.col("event_uuid").isNotNull()).dropDuplicates(["event_uuid"])


def non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def top_level_keys(parsed: DataFrame) -> DataFrame:
    """One row per (record, distinct top-level key) of JSON-object bodies."""
    return objects(parsed).select(
        *CAPTURE_FIELDS, F.explode(F.array_distinct(F.json_object_keys("body"))).alias("raw_key"))
