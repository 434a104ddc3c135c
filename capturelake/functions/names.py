"""Table-safe column names for clickstream keys.

Rule: strip spaces at both ends, drop one leading underscore, then turn every character that is
not a letter or digit into ``_``. Case is kept and runs of ``_`` are not collapsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _clean(key, replace: Callable, other: str):
    """The rule, for any ``replace(text, pattern, by)``; ``other`` matches what is no letter or digit."""
    for pattern, by in ((r"^ +| +(?![\s\S])", ""), ("^_", ""), (other, "_")):
        key = replace(key, pattern, by)
    return key


def clean_name(key: str) -> str:
    return _clean(key, lambda text, pattern, by: re.sub(pattern, by, text), r"[\W_]")


def clean_name_col(key: Column) -> Column:
    return _clean(key, F.regexp_replace, r"[^\p{L}\p{N}]")


def clean_names(keys: list[str]) -> list[str]:
    """Clean names of distinct keys in first-seen order.

    A key listed twice yields one column. Two different keys whose clean names are equal,
    ignoring case, would overwrite each other, so they raise ``ValueError``.
    """
    seen: dict[str, str] = {}
    out: list[str] = []
    for key in dict.fromkeys(keys):
        name = clean_name(key)
        other = seen.get(name.lower())
        if other is not None:
            raise ValueError(f"keys {other!r} and {key!r} both clean to column {name!r}")
        seen[name.lower()] = key
        out.append(name)
    return out
