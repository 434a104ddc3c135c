"""Column expressions over capture paths and capture time stamps.

A capture file path below the archive root is ``<partition>/yyyy/MM/dd/HH/mm/ss.avro``; the time
in it is the start of the capture window that wrote the file. Slices select files by these
directories, never by a time inside the message.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPTHS = ("hour", "day", "month", "year")

# Broker enqueue time as the capture writes it, e.g. "12/30/2023 9:48:29 PM".
ENQUEUED_FORMAT = "M/d/yyyy h:mm:ss a"
# Source commit time in a change message header, e.g. "2024-01-01T10:00:00.123".
COMMIT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

_TIME_DIRS = r"^[^/]+/([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2})/([0-9]{2})/([0-9]{2})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def partition_id(path: Column | str) -> Column:
    """Broker partition: the first element of the capture path."""
    return F.split(_c(path), "/").getItem(0).try_cast("int")


def hour_dir(path: Column | str) -> Column:
    """The ``yyyy/MM/dd/HH`` directory of a capture path, or NULL if the path has another shape."""
    return F.nullif(F.regexp_extract(_c(path), _TIME_DIRS, 1), F.lit(""))


def slice_hour(path: Column | str) -> Column:
    """The hour directory of a capture path as a timestamp."""
    return F.try_to_timestamp(hour_dir(path), F.lit("yyyy/MM/dd/HH"))


def file_time(path: Column | str) -> Column:
    """Start of the capture window in the path (``yyyy/MM/dd/HH/mm/ss``) as a timestamp."""
    p = _c(path)
    stamp = F.concat_ws(
        "/", F.regexp_extract(p, _TIME_DIRS, 1), F.regexp_extract(p, _TIME_DIRS, 2),
        F.regexp_extract(p, _TIME_DIRS, 3))
    return F.try_to_timestamp(stamp, F.lit("yyyy/MM/dd/HH/mm/ss"))


def enqueued_time(col: Column | str) -> Column:
    """Broker enqueue text ``M/D/YYYY h:mm:ss AM|PM`` (UTC) as a timestamp."""
    return F.try_to_timestamp(_c(col), F.lit(ENQUEUED_FORMAT))


def commit_time(col: Column | str) -> Column:
    """Change header time (``yyyy-MM-ddTHH:mm:ss.SSS``, UTC) as a timestamp."""
    c = _c(col)
    return F.coalesce(F.try_to_timestamp(c, F.lit(COMMIT_FORMAT)), c.try_cast("timestamp"))


def iso_time(col: Column | str) -> Column:
    """ISO-8601 text such as ``2024-01-01T10:00:00.123Z`` as a timestamp."""
    return _c(col).try_cast("timestamp")


def parse_slice(slice_time: str, depth: str) -> tuple[str, str, str, str]:
    """Validate a slice and return its zero-padded year, month, day and hour.

    ``slice_time`` is ``yyyy-MM-dd HH:mm:ss``; parts finer than ``depth`` are ignored.
    """
    if depth not in DEPTHS:
        raise ValueError(f"unknown slice depth {depth!r}; expected one of {', '.join(DEPTHS)}")
    try:
        t = _dt.datetime.strptime(slice_time, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError) as exc:
        raise ValueError(f"slice time {slice_time!r} is not yyyy-MM-dd HH:mm:ss") from exc
    return t.strftime("%Y"), t.strftime("%m"), t.strftime("%d"), t.strftime("%H")


def slice_prefix(slice_time: str, depth: str) -> str:
    """Directory prefix (below the partition) that every file of the slice starts with."""
    y, m, d, h = parse_slice(slice_time, depth)
    return {"year": f"{y}/", "month": f"{y}/{m}/", "day": f"{y}/{m}/{d}/",
            "hour": f"{y}/{m}/{d}/{h}"}[depth]


def slice_glob(slice_time: str, depth: str) -> str:
    """Glob below the archive root that lists exactly the files of one slice."""
    y, m, d, h = parse_slice(slice_time, depth)
    return {"hour": f"*/{y}/{m}/{d}/{h}/*/*", "day": f"*/{y}/{m}/{d}/*/*/*",
            "month": f"*/{y}/{m}/*/*/*/*", "year": f"*/{y}/*/*/*/*/*"}[depth]


def in_slice(path: Column | str, slice_time: str, depth: str) -> Column:
    """True for capture paths whose date directories lie in the slice."""
    prefix = slice_prefix(slice_time, depth)
    hd = hour_dir(path)
    exact = hd == F.lit(prefix) if depth == "hour" else hd.startswith(prefix)
    # The containment test can be evaluated inside the Parquet reader; the exact test follows.
    return _c(path).contains(f"/{prefix}") & exact


def slice_start_of(slice_time: str, depth: str) -> _dt.datetime:
    """First instant of the slice."""
    y, m, d, h = parse_slice(slice_time, depth)
    parts = {"year": (y, "01", "01", "00"), "month": (y, m, "01", "00"),
             "day": (y, m, d, "00"), "hour": (y, m, d, h)}[depth]
    return _dt.datetime(int(parts[0]), int(parts[1]), int(parts[2]), int(parts[3]))
