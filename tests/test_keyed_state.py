"""Keyed state in buckets and month-by-month loads, with made-up messages."""

import datetime as dt
import json
import tempfile

import pytest

from capturelake.operators import cdc
from capturelake.operators.keyed_state import KeyedState
from capturelake.plans import file_jobs
from capturelake.plans.cdc_jobs import target_rows
from capturelake.sinks.ledger import Ledger
from capturelake.sinks.tables import TableSink
from capturelake.sources.capture import avro_format
from helpers import capture_df, capture_rows, change


def _changes(spark, *messages):
    return cdc.data_messages(cdc.parse_envelope(capture_df(spark, capture_rows(messages))))


def test_merge_touches_only_its_buckets(spark):
    state = KeyedState(spark, tempfile.mkdtemp(), buckets=8)
    first = state.merge("1", _changes(spark, *[change("T", "INSERT", {"K": i, "V": "a"}, seq=f"{i:03d}") for i in range(40)]), "K")
    before = state.versions()
    second = state.merge("2", _changes(spark, change("T", "DELETE", {"K": 3, "V": "a"}, seq="100"), change("T", "UPDATE", {"K": 4, "V": "b"}, seq="101")), "K")
    assert len(first) == 8 and 1 <= len(second) <= 2
    assert {b for b, v in state.versions().items() if v != before[b]} == set(second)
    # An older change and a repeated merge change nothing; an empty one touches nothing.
    state.merge("3", _changes(spark, change("T", "INSERT", {"K": 3, "V": "late"}, seq="050")), "K")
    assert state.merge("2", _changes(spark, change("T", "INSERT", {"K": 90}, seq="900")), "K") == []
    assert state.merge("4", _changes(spark), "K") == []
    rows = {r["K"]: r["V"] for r in state.live_rows(("K", "V")).collect()}
    assert rows == {str(i): "b" if i == 4 else "a" for i in range(40) if i != 3}


def test_months_without_files_and_restart(spark):
    root = tempfile.mkdtemp()
    months = {"2023/11": [change("A.B", "REFRESH", {"K": 1}, seq="1"), change("C.D", "INSERT", {"K": 1}, seq="2")],
              "2024/01": [change("C.D", "DELETE", {"K": 1}, seq="3"), change("A.B", "REFRESH", {"K": 2}, seq="4"), "[1]"]}
    for month, bodies in months.items():
        capture_df(spark, capture_rows(bodies)).drop("capture_file").coalesce(1).write.format(avro_format(spark)).save(f"{root}/archive/0/{month}/05/10/00")
    feed = {"isBusinessDateUpdatePossible": False, "schema": [{"columnName": "K", "isBusinessDate": False}]}
    with open(f"{root}/feeds.json", "w") as f:
        json.dump({"feedList": [{"feed": feed | {"sourceTableName": s, "targetSourceImageTable": t}} for s, t in (("A.B", "a.b"), ("C.D", "c.d"))]}, f)
    sink, ledger = TableSink(spark, f"{root}/tables", "_months"), Ledger(spark, f"{root}/ledger")

    def load(archive=f"{root}/archive"):
        return sorted(tuple(r) for r in file_jobs.change_logs_by_month(spark, archive, f"{root}/feeds.json", sink, f"{root}/work", ledger).collect())

    november, january = dt.datetime(2023, 11, 1), dt.datetime(2024, 1, 1)
    want = [(november, "a.b", "A.B", "overwrite", 1, 0, 1), (november, "c.d", "C.D", "append", 1, 0, 1),
            (january, "a.b", "A.B", "overwrite", 1, 0, 1), (january, "c.d", "C.D", "append", 1, 1, 2)]
    assert load() == want and load() == want
    assert [r["K"] for r in target_rows(sink, "a.b").collect()] == ["2"] and target_rows(sink, "c.d").count() == 2
    with pytest.raises(FileNotFoundError):
        load(f"{root}/nowhere")
    assert file_jobs.months_through_next([]) == []
