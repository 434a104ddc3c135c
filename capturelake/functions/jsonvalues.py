"""Column expressions that read values out of parsed JSON.

Two parsed forms are used:

* a row image parsed as ``map<string,string>`` keeps every key with its value as JSON text
  (strings unquoted, objects compact in body order, JSON null as SQL NULL). Keys may repeat; the
  last occurrence wins, as in a JSON object decoder.
* a clickstream field parsed as ``variant`` keeps the value's JSON type, so ``0`` and ``"0"`` stay
  apart. A JSON null is a variant null, which is not SQL NULL.

JSON readers write minus zero and numbers with a fraction or an exponent anew (``1.50`` as ``1.5``). The few
bodies that hold such numbers are parsed with them marked and quoted, and the marks are taken off the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value stored for a configured column that the row image lacks.
MISSING_MARKER = "COL NOT IN SOURCE"
# Value stored for a clickstream key that is missing or falsy.
EVENT_MARKER = "NV"
# JSON texts of the values a clickstream default treats as empty: null, "", 0, 0.0, -0.0,
# false, [] and {}.
FALSY_JSON = ("null", '""', "0", "0.0", "-0.0", "false", "[]", "{}")

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A value that looks like such a number; strings may match too, but not the seconds of a time.
_DECIMAL_HINT = r'[:,\[]\s*+(?:-?[0-9]++[.eE]|-0)(?<![0-9]:[0-9]{2}[.])'
# All text up to the next such number outside of strings, and the number.
_DECIMAL = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\[\s\S])*+"|(?!-0(?![0-9.eE]))-?[0-9]++(?![0-9.eE]))*+)'
            r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)|-0(?![0-9.eE]))')
# A private-use character before each number that is quoted for the parse.
_MARK = "\ue000"


def has_decimals(body: Column) -> Column:
    """Whether a body may hold numbers whose text a parse would change."""
    return F.coalesce(body.rlike(_DECIMAL_HINT) & ~body.contains(_MARK), F.lit(False))


def decimals_marked(body: Column) -> Column:
    return F.regexp_replace(body, _DECIMAL, f'$1"{_MARK}$2"')


def decimals_restored(value: Column) -> Column:
    """A parsed value with its marked numbers as they stood in the body."""
    return F.regexp_replace(value, f'"?{_MARK}([0-9.eE+-]+)"?', "$1")


def looks_falsy(text: Column) -> Column:
    """Whether a value with this text may be falsy; strings like ``"0"`` only look so."""
    return ((F.octet_length(text) <= len("false")) | text.startswith("0") | text.startswith("-")) & text.rlike(r"^(?:-?0|(?:false|\[\]|\{\})?$)")


def is_falsy_json(v: Column) -> Column:
    """Whether a value that is there is falsy."""
    return F.find_in_set(F.to_json(v), F.lit(",".join(FALSY_JSON))) > 0


def json_path(body: Column, path: str) -> Column:
    """Text at a JSON path: strings unquoted, objects compact, numbers as written; NULL when absent."""
    return F.when(has_decimals(body), decimals_restored(F.get_json_object(decimals_marked(body), path))) \
        .otherwise(F.get_json_object(body, path))


def _key(key: Column | str) -> Column:
    return F.lit(key) if isinstance(key, str) else key


def map_has(image: Column, key: Column | str) -> Column:
    """True when the image holds the key (exact, case-sensitive); NULL when the image is NULL."""
    return F.array_contains(F.map_keys(image), _key(key))


def map_value(image: Column, key: Column | str) -> Column:
    """Text of the last occurrence of ``key`` in the image, NULL when absent or JSON null."""
    k = _key(key)
    return F.try_element_at(F.filter(F.map_entries(image), lambda e: e["key"] == k),
                            F.lit(-1))["value"]


def image_value(image: Column, key: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Configured-column value: the key's text, NULL for JSON null, the marker when absent."""
    return F.when(F.coalesce(map_has(image, key), F.lit(False)), map_value(image, key)) \
        .otherwise(F.lit(marker))


def variant_kind(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``, ...)."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_kind(v) == F.lit("STRING"), F.lit(False))


def is_json_integer(v: Column) -> Column:
    return F.coalesce(variant_kind(v).isin(*_INTEGER_KINDS), F.lit(False))


def json_string(v: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(is_json_string(v), v.cast("string"))


def json_text(v: Column) -> Column:
    """Value text: strings unquoted, numbers and booleans as text, containers as compact JSON.

    NULL for an absent key or a JSON null.
    """
    return F.when(~F.is_variant_null(v), v.cast("string"))


def is_json_true(v: Column) -> Column:
    return F.coalesce(F.to_json(v) == F.lit("true"), F.lit(False))


def is_falsy(v: Column) -> Column:
    """Absent, null, "", 0, 0.0, false, [] or {}; "0", "false", " " and [0] are not falsy.

    Writing a value as JSON costs far more than taking its text, so only texts that begin like a falsy value are tested so.
    """
    text = v.cast("string")
    return F.when(text.isNull() | (text == ""), F.lit(True)).otherwise(
        F.substring(text, 1, 1).isin("0", "-", "f", "[", "{") & F.to_json(v).isin(*FALSY_JSON))


def decimal_amount(text: Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text read as an exact decimal; NULL when it is not a number."""
    return F.trim(text).try_cast(f"decimal({precision},{scale})")
