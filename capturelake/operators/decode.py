"""Body decoding and body classification.

``decode_body`` turns the binary body into text byte for byte. ``body_status`` names what kind
of body a record holds, from a parse the caller already made with a corrupt-record column, so
that classifying costs no second parse on good records:

* ``empty``: the body is NULL or has no bytes;
* ``not_json``: its text is not one valid JSON value (a leading byte-order mark is invalid);
* ``not_object``: valid JSON that is not an object;
* ``object``: a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
# Strict JSON: no single quotes, no NaN or Infinity, no leading zeros, no comments.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}
# A schema that reads no field: parsing with it only tokenizes the body to check it.
_PROBE = T.StructType([T.StructField("_probe", T.StringType()), T.StructField(CORRUPT, T.StringType())])


def decode_body(df: DataFrame, keep: tuple[str, ...] = ("capture_file",)) -> DataFrame:
    """``body`` (UTF-8 text of ``Body``) with the three capture fields and the kept columns."""
    return df.select(*keep, F.col("Body").cast("string").alias("body"),
                     "SequenceNumber", "Offset", "EnqueuedTimeUtc")


def body_status(body_bytes: Column, body_text: Column, parsed: Column) -> Column:
    """Kind of body, given ``parsed = from_json(body_text, schema + _corrupt_record, STRICT_JSON)``.

    The parse stops at the end of the first value and fails on repeated keys within variants, so
    records that it flagged, or with text after a closing brace, get a full test; they are rare.
    """
    flagged = parsed.isNull() | parsed[CORRUPT].isNotNull() | body_text.rlike(r"\}\s*+[^\s,}\]]")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), body_text, F.lit("]"))) == 1, F.lit(False))
    probe = F.from_json(body_text, _PROBE, STRICT_JSON)
    braced = body_text.rlike(r"^\s*\{")
    return (F.when(body_bytes.isNull() | (F.octet_length(body_bytes) == 0), F.lit("empty"))
            .when(~flagged, F.lit("object"))
            .when(~alone, F.lit("not_json"))
            .when(braced & probe.isNotNull() & probe[CORRUPT].isNull(), F.lit("object"))
            .when(braced | F.try_parse_json(body_text).isNull(), F.lit("not_json"))
            .otherwise(F.lit("not_object")))


def with_body_status(df: DataFrame) -> DataFrame:
    """Add ``body_status`` to capture records without extracting any field."""
    text = F.col("Body").cast("string")
    return df.withColumn("body_status", body_status(F.col("Body"), text, F.from_json(text, _PROBE, STRICT_JSON)))


def parsed_once(**columns: Column) -> Column:
    """Parse results, by name, as the output of a generator, so every later use reads one result.

    Filters on a plain projection of ``from_json`` are pushed below it with the parse copied into
    each predicate; a generator's output cannot be pushed through, so each body is parsed once.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
