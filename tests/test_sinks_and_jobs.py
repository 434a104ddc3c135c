"""Sinks and change-log jobs on real tables in a fresh folder, with made-up messages."""

import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from capturelake.plans import cdc_jobs
from capturelake.sinks.ledger import Ledger
from capturelake.sinks.tables import TableSink
from helpers import capture_df, capture_rows, catalog_df, change

FEEDS = [("REF.P", "ref.p_log", False, [("K", False), ("N", False)]),
         ("APP.T", "app.t_log", True, [("K", False), ("D", True)])]


def _archive(spark):
    h10 = capture_rows([change("REF.P", "REFRESH", {"K": 1, "N": "a"}, seq="1"),
                        change("APP.T", "INSERT", {"K": 1, "D": "x"}, seq="2"),
                        change("APP.T", "UPDATE", {"K": 1, "D": "y"}, {"K": 1, "D": "x"}, seq="3")], "2024/01/01/10", start=1)
    h11 = capture_rows([change("APP.T", "DELETE", {"K": 1, "D": "y"}, seq="4"), "[1]",
                        change("APP.T", "UPDATE", {"K": 2, "D": "y"}, seq="5")], "2024/01/01/11", start=10)
    h12 = capture_rows([change("REF.P", "REFRESH", {"K": 2, "N": "b"}, seq="6"),
                        change("REF.P", "INSERT", {"K": 3, "N": "c"}, seq="7")], "2024/01/01/12", start=20)
    return capture_df(spark, h10 + h11 + h12), catalog_df(spark, FEEDS)


def _contents(sink, feeds):
    out = {}
    for t in feeds:
        if sink.exists(t):
            out[t] = sorted(tuple(r) for r in cdc_jobs.target_rows(sink, t).collect())
    return out


def test_backfill_in_one_pass_equals_hour_by_hour(spark):
    records, cat = _archive(spark)
    root = tempfile.mkdtemp()
    one = TableSink(spark, f"{root}/a", "_one")
    loop = TableSink(spark, f"{root}/b", "_loop")
    report = {r["target_table"]: r for r in cdc_jobs.backfill(spark, records, cat, one, f"{root}/wa").collect()}
    cdc_jobs.backfill_by_hour(spark, records, cat, loop, f"{root}/wb")
    targets = ["ref.p_log", "app.t_log"]
    assert _contents(one, targets) == _contents(loop, targets)
    assert report["ref.p_log"]["rows_in_target"] == 2 and report["ref.p_log"]["slices_written"] == 2
    assert report["app.t_log"]["rows_in_target"] == 4 and report["app.t_log"]["deleted_rows"] == 2


def test_backfill_writes_one_small_file_per_hour(spark):
    bodies = [change("APP.T", "INSERT", {"K": i, "D": "x"}, seq=str(i)) for i in range(40)]
    root = tempfile.mkdtemp()
    records = capture_df(spark, capture_rows(bodies)).repartition(4)
    cdc_jobs.backfill(spark, records, catalog_df(spark, FEEDS), TableSink(spark, f"{root}/w", "_few"), f"{root}/work")
    assert len(list(pathlib.Path(root, "w").rglob("load_slice=*/*.parquet"))) == 1


def test_slice_restart_writes_each_target_once(spark):
    records, cat = _archive(spark)
    root = tempfile.mkdtemp()
    sink = TableSink(spark, f"{root}/w", "_r")
    ledger = Ledger(spark, f"{root}/ledger")
    seen = []

    def stop(t):
        seen.append(t)
        raise RuntimeError("stop")
    with pytest.raises(RuntimeError):
        cdc_jobs.run_cdc_slice(spark, records, cat, "2024-01-01 00:00:00", "day", sink, f"{root}/work", ledger, stop)
    run = cdc_jobs.run_cdc_slice(spark, records, cat, "2024-01-01 00:00:00", "day", sink, f"{root}/work", ledger)
    again = cdc_jobs.run_cdc_slice(spark, records, cat, "2024-01-01 00:00:00", "day", sink, f"{root}/work", ledger)
    rep = {r["target_table"]: (r["write_mode"], r["rows_written"]) for r in run.report.collect()}
    assert rep == {"ref.p_log": ("overwrite", 3), "app.t_log": ("append", 4)}
    assert {r["target_table"] for r in again.report.collect()} == set(rep)
    for t, (_, n) in rep.items():
        assert cdc_jobs.target_rows(sink, t).count() == n
    assert run.skipped.get("not_object") == 1


def test_positional_write_checks_layout(spark):
    sink = TableSink(spark, tempfile.mkdtemp(), "_p")
    sink.ensure("x.t", ["a", "b"])
    sink.append_by_position(spark.createDataFrame([("1", "2")], "a string, b string"), "x.t")
    with pytest.raises(ValueError):
        sink.append_by_position(spark.createDataFrame([("1", "2")], "b string, a string"), "x.t")
    sink.create_or_append(spark.createDataFrame([("3", "4")], "b string, a string"), "x.t")
    assert sorted(tuple(r) for r in sink.read("x.t").collect()) == [("1", "2"), ("4", "3")]


def test_refresh_replaces_all_partitions(spark):
    sink = TableSink(spark, tempfile.mkdtemp(), "_q")
    sink.ensure("x.r", ["a"], ("p",))
    sink.replace_partitions(spark.createDataFrame([("1", "p1"), ("2", "p2")], "a string, p string"), "x.r")
    sink.replace_partitions(spark.createDataFrame([("3", "p2")], "a string, p string"), "x.r")
    assert sorted(r["a"] for r in sink.read("x.r").collect()) == ["1", "3"]
    sink.replace_table(spark.createDataFrame([("9", "p3")], "a string, p string"), "x.r")
    assert [r["a"] for r in sink.read("x.r").collect()] == ["9"]


def test_empty_and_unrouted_slices_write_nothing(spark):
    records, cat = _archive(spark)
    root = tempfile.mkdtemp()
    sink = TableSink(spark, f"{root}/w", "_e")
    empty = cdc_jobs.run_cdc_slice(spark, records.limit(0), cat, "2024-01-01 03:00:00", "hour", sink, f"{root}/work")
    other = capture_df(spark, capture_rows([change("NO.FEED", "INSERT", {"K": 1})], "2024/01/01/04"))
    unrouted = cdc_jobs.run_cdc_slice(spark, other, cat, "2024-01-01 04:00:00", "hour", sink, f"{root}/work")
    assert empty.report.count() == unrouted.report.count() == 0 and unrouted.skipped["unconfigured"] == 1
    assert not sink.exists("ref.p_log") and not sink.exists("app.t_log")


def test_finished_slice_is_not_touched_again(spark):
    records, cat = _archive(spark)
    root = tempfile.mkdtemp()
    sink, ledger = TableSink(spark, f"{root}/w", "_f"), Ledger(spark, f"{root}/ledger")

    def run():
        return cdc_jobs.run_cdc_slice(spark, records, cat, "2024-01-01 00:00:00", "day", sink, f"{root}/work", ledger)

    first = sorted(map(tuple, run().report.collect()))
    files = sorted(str(p) for p in pathlib.Path(root).rglob("*"))
    assert sorted(map(tuple, run().report.collect())) == first
    assert sorted(str(p) for p in pathlib.Path(root).rglob("*")) == files
