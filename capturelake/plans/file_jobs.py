"""The change-log job as deployed: month after month, from the archive's Avro files and a catalog file.

Months come from the names of the archive's folders, so nothing is read to find them, and each run
lists and reads only its own month's files. The run after the last month with files finds nothing and
leaves every target as it is. With a ledger a restart skips finished months and finished targets.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from capturelake.plans.cdc_jobs import run_cdc_slice
from capturelake.session import ensure_utc
from capturelake.sinks.ledger import Ledger
from capturelake.sinks.tables import TableSink
from capturelake.sources import capture, catalog

MONTH_REPORT = ("slice_start timestamp, target_table string, source_table string, write_mode string, rows_written bigint, "
                "deleted_rows bigint, rows_in_target bigint")


def months_through_next(months: list[_dt.datetime]) -> list[_dt.datetime]:
    """Every month from the first given one to the one after the last, months without files included."""
    if not months:
        return []
    first, last = (m.year * 12 + m.month - 1 for m in (min(months), max(months)))
    return [_dt.datetime(m // 12, m % 12 + 1, 1) for m in range(first, last + 2)]


def change_logs_by_month(spark: SparkSession, archive_root: str, catalog_path: str, sink: TableSink, work: str,
                         ledger: Ledger | None = None) -> DataFrame:
    """Land every month of an Avro archive in the change logs, earliest first.

    Returns one row per month and target written, with the rows that the target then holds. A missing
    root or an unusable catalog is an error before any write.
    """
    ensure_utc(spark)
    months = months_through_next(capture.months_of_files(spark, archive_root))
    feeds = catalog.read_catalog_json(spark, catalog_path)
    catalog.check_catalog(feeds)
    report, held = [], {}
    for month in months:
        start = month.strftime("%Y-%m-%d %H:%M:%S")
        records = capture.slice_files(spark, archive_root, start, "month")
        for r in run_cdc_slice(spark, records, feeds, start, "month", sink, work, ledger).report.collect():
            earlier = held.get(r["target_table"], 0) if r["write_mode"] == "append" else 0
            held[r["target_table"]] = earlier + r["rows_written"]
            report.append((month, *r, held[r["target_table"]]))
    for target, rows in held.items():
        found = sink.read(target).count()
        if found != rows:
            raise RuntimeError(f"{target} holds {found} rows where its runs leave {rows}")
    return spark.createDataFrame(report, MONTH_REPORT)
