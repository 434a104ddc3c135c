"""Broadcasting behind a size check.

A side is broadcast only after counting that it holds at most ``max_rows`` rows; a larger side
is left to a shuffle join, which adaptive execution may still turn into a broadcast from
measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def fits(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return F.broadcast(df) if fits(df, max_rows) else df
