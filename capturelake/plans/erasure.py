"""Erasing people from written tables.

Change logs are only ever appended to, so the rows of a member who was deleted at the source would stay
for good. Erasure finds the load partitions that hold such rows, writes these partitions anew without
them and leaves all others as they are. Rows set aside in quarantine are erased in the same way. What is
kept of a partition is staged first, so a stop never loses rows, and a second run finds nothing to erase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.operators import state
from capturelake.operators.small import broadcast_if_small
from capturelake.plans import common
from capturelake.plans.cdc_jobs import LOAD_SLICE, backfill
from capturelake.session import work_dir
from capturelake.sinks.tables import TableSink, by_partition

MEMBER_FEED, MEMBER_ID = 0, "MEMBER_ID"
QUARANTINE_TABLE = "quarantine.change_rows"
REPORT = "target_table string, rows_before bigint, rows_erased bigint, rows_after bigint"


def deleted_keys(messages: DataFrame, key_column: str) -> DataFrame:
    """``erased``: keys whose last change is a delete; a key that was inserted again is not deleted."""
    last = state.latest_per_key(messages, key_column)
    return last.where((F.col("last.operation") == "DELETE") & F.col("_key").isNotNull()).select(F.col("_key").alias("erased"))


def remove_rows(sink: TableSink, table: str, found: DataFrame, matches: Column, stage: str) -> int:
    """Remove the rows of a table that match a row of ``found``; return how many went.

    ``stage`` is a new folder for what the rewritten partitions keep.
    """
    rows, found = sink.read(table), broadcast_if_small(found)
    hit = {r[LOAD_SLICE]: r["count"] for r in rows.join(found, matches, "left_semi").groupBy(LOAD_SLICE).count().collect()}
    if hit:
        kept = rows.where(F.col(LOAD_SLICE).isin(*hit)).join(found, matches, "left_anti")
        kept.write.parquet(stage)
        kept = sink.spark.read.schema(kept.schema).parquet(stage)
        sink.replace_partitions(by_partition(kept, LOAD_SLICE), table)
        left = {r[0] for r in kept.select(LOAD_SLICE).distinct().collect()}
        for load in sorted(set(hit) - left):
            sink.empty_partition(table, LOAD_SLICE, load)
    return sum(hit.values())


def erase(sink: TableSink, table: str, column: str, keys: DataFrame, stage: str) -> tuple[int, int]:
    """Remove the rows of a table whose ``column`` is among ``keys.erased``; return rows before and rows erased.

    A table without the column is left alone. ``stage`` is a new folder for what the rewritten partitions keep.
    """
    rows = sink.read(table)
    before = rows.count()
    if column not in rows.columns:
        return before, 0
    return before, remove_rows(sink, table, keys, F.col(column) == F.col("erased"), stage)


def cdc_erase_deleted_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole change archive, then erase deleted members from every change log and the quarantine."""
    root = work_dir(spark, "erasure")
    sink = TableSink(spark, f"{root}/warehouse", "_" + root.rsplit("-", 1)[-1])
    targets = [r["target_table"] for r in backfill(
        spark, common.cdc_capture(spark, tables_dir), common.feed_catalog(spark, tables_dir), sink, f"{root}/work",
        QUARANTINE_TABLE, (MEMBER_ID,)).collect()]
    messages, _ = common.feed_messages(spark, tables_dir, MEMBER_FEED)
    keys = deleted_keys(messages, MEMBER_ID).checkpoint()
    report = []
    for table in [*targets, QUARANTINE_TABLE]:
        before, erased = erase(sink, table, MEMBER_ID, keys, f"{root}/kept/{table}")
        after = sink.read(table).count()
        if after != before - erased:
            raise RuntimeError(f"{table} holds {after} rows after erasing {erased} of {before}")
        report.append((table, before, erased, after))
    return spark.createDataFrame(report[:-1], REPORT)
