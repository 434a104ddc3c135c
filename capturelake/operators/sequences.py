"""Ordered operations within groups that stay balanced when one group is huge.

A window partitioned by a key sends the whole key to one task. A single source row updated all
day, a monitor producing a tenth of all traffic, or a broker partition holding a quarter of the
archive would then be processed by one task. These operators split every group into *chunks*
along its order (for example the commit hour of a change, or a range of sequence numbers) with a
chunk expression that never decreases along the order. Each chunk is ordered alone; a small
per-chunk summary, one row per (group, chunk), carries the hand-over between consecutive chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _cols(names):
    return [F.col(n) for n in names]


def _join_summary(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join rows to their chunk summary; NULL keys and chunks match each other."""
    on = keys + ["_chunk"]
    renamed = summary.select(*[F.col(k).alias(f"_s_{i}") for i, k in enumerate(on)],
                             *[c for c in summary.columns if c not in on])
    cond = [rows[k].eqNullSafe(renamed[f"_s_{i}"]) for i, k in enumerate(on)]
    return rows.join(renamed, cond, "inner")


def lead_within(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                carry: list[str]) -> DataFrame:
    """Add, per row, the ``carry`` values of the next row of its group and its 1-based position.

    Adds ``next_<c>`` for each carried column, ``has_next`` and ``position``. ``chunk`` must not
    decrease along ``order`` within a group.
    """
    chunked = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*_cols(order))
    rows = chunked.withColumn("_pos", F.row_number().over(in_chunk))
    for c in carry:
        rows = rows.withColumn(f"_lead_{c}", F.lead(c).over(in_chunk))
    first = F.min_by(F.struct(*_cols(carry)), F.struct(*_cols(order)))
    summary = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"), first.alias("_first"))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(
        *keys, "_chunk", "_n",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"),
        F.lead("_first").over(across).alias("_next_first"))
    joined = _join_summary(rows, summary, keys)
    last_in_chunk = F.col("_pos") == F.col("_n")
    extra = [F.when(last_in_chunk, F.col("_next_first")[c]).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}")
             for c in carry]
    has_next = (~last_in_chunk) | F.col("_next_first").isNotNull()
    out = joined.select(*df.columns, *extra, has_next.alias("has_next"),
                        (F.col("_offset") + F.col("_pos")).alias("position"))
    return out


def max_before(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
               value: str) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among earlier rows of the group (NULL for the first)."""
    chunked = df.withColumn("_chunk", chunk)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*_cols(order)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = chunked.withColumn("_prior_in_chunk", F.max(value).over(in_chunk))
    summary = rows.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    across = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.max("_chunk_max").over(across).alias("_prior_chunks"))
    joined = _join_summary(rows, summary, keys)
    best = F.greatest(F.col("_prior_in_chunk"), F.col("_prior_chunks"))
    return joined.select(*df.columns, best.alias("max_before"))


def sequence_chunk(col: str, width: int = 1 << 16) -> Column:
    """Chunk of a numeric sequence: fixed-width ranges of values."""
    return F.floor(F.col(col) / F.lit(width))


def text_prefix_chunk(col: str, length: int = 10) -> Column:
    """Chunk of a fixed-width sortable text (such as a change sequence): its first characters."""
    return F.substring(F.col(col), 1, length)


def hour_chunk(col: str) -> Column:
    return F.date_trunc("hour", F.col(col))
