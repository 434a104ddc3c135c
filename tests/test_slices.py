"""Slices of small made-up archives: files by directory, and types inferred from JSON values."""

import json
import tempfile

import pytest

from capturelake.functions.names import clean_names
from capturelake.plans import event_reports
from capturelake.sources import capture
from helpers import capture_df, capture_rows


def test_slice_files_reads_only_the_slice(spark):
    root = tempfile.mkdtemp()
    for hour in ("10", "12"):
        rows = capture_df(spark, capture_rows([hour, "{}"], hour=f"2024/01/01/{hour}"))
        rows.selectExpr("SequenceNumber", "Offset", "EnqueuedTimeUtc",
                        "cast(null as array<struct<key:string,value:string>>) Properties", "Body").coalesce(1) \
            .write.format("org.apache.spark.sql.avro.AvroFileFormat").save(f"{root}/0/2024/01/01/{hour}/05")
    count = {hour: capture.slice_files(spark, root, f"2024-01-01 {hour}:30:00", "hour").count() for hour in ("10", "11", "12")}
    assert count == {"10": 2, "11": 0, "12": 2}
    assert capture.slice_files(spark, root, "2024-01-01 00:00:00", "day").count() == 4
    with pytest.raises(FileNotFoundError):
        capture.slice_files(spark, f"{root}/none", "2024-01-01 10:00:00", "hour")


def test_inferred_types(spark):
    root = tempfile.mkdtemp()
    bodies = ['{"dom.viewport_height": 100.0, "dom.viewport_width": 5, "logged_in_state": true, "channel": {"a": 1}, '
              '"suffix_id": [1], "cover_code": 1, "cover_type": 10000000000000000000}',
              '{"dom.viewport_height": 7, "dom.viewport_width": 6, "logged_in_state": true, "channel": {"b": 2}, '
              '"suffix_id": [2], "cover_code": true, "cover_type": 3}']
    assert all(json.loads(b) for b in bodies)
    capture_df(spark, capture_rows(bodies)).write.parquet(f"{root}/web_capture.parquet")
    expected = {"dom.viewport_height": "double", "dom.viewport_width": "bigint", "logged_in_state": "boolean", "channel": "struct",
                "suffix_id": "array", "cover_code": "string", "cover_type": "bigint", "page_name": "string"}
    got = {r["column_name"]: r["inferred_type"] for r in event_reports.json_infer(spark, root).collect()}
    assert len(got) == 48 and {k: got[n] for k, n in zip(expected, clean_names(list(expected)))} == expected
    empty = event_reports.json_infer(spark, root, "2024-01-01 11:00:00").collect()
    assert len(empty) == 48 and {r["inferred_type"] for r in empty} == {"string"}
