"""Text labels of a slice: compact stamp, directory path and zero-padded parts.

Labels are partition values for change logs partitioned by slice, and names in reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_COLUMNS = ("slice_year", "slice_month", "slice_day", "slice_hour")


def label_compact(ts: Column) -> Column:
    """``yyyyMMddHHmmss``."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def label_path(ts: Column) -> Column:
    """``yyyy/MM/dd/HH``."""
    return F.date_format(ts, "yyyy/MM/dd/HH")


def label_parts(ts: Column, names: tuple[str, ...] = LABEL_COLUMNS) -> list[Column]:
    """Year, month, day and hour as zero-padded text (4, 2, 2, 2 characters)."""
    fmts = ("yyyy", "MM", "dd", "HH")
    return [F.date_format(ts, f).alias(n) for f, n in zip(fmts, names)]
