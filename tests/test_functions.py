import datetime as dt

import pytest
from pyspark.sql import functions as F

from capturelake.functions import jsonvalues as jv
from capturelake.functions import names, paths
from capturelake.operators import cdc, decode, events
from helpers import capture_df, capture_rows


def test_clean_name_rule():
    assert names.clean_name(" _a.b ") == "a_b"
    assert names.clean_name("__x") == "_x"
    assert names.clean_name("a..b") == "a__b"
    assert names.clean_name("meta.format-detection") == "meta_format_detection"


def test_clean_names_collapse_repeats_and_reject_collisions():
    assert names.clean_names(["event_name", "a.b", "event_name"]) == ["event_name", "a_b"]
    with pytest.raises(ValueError):
        names.clean_names(["a.b", "a-b"])
    with pytest.raises(ValueError):
        names.clean_names(["A.b", "a_b"])


def test_clean_name_column_matches_python(spark):
    keys = [" _a.b ", "__x", "a..b", "dom.url", " page.lang ", "_sm_flags", "né-x"]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select(names.clean_name_col(F.col("k"))).collect()
    assert [r[0] for r in got] == [names.clean_name(k) for k in keys]


def test_slice_depths():
    assert paths.slice_glob("2024-01-15 10:23:45", "hour") == "*/2024/01/15/10/*/*"
    assert paths.slice_glob("2024-01-15 10:23:45", "day") == "*/2024/01/15/*/*/*"
    assert paths.slice_glob("2024-01-15 10:23:45", "month") == "*/2024/01/*/*/*/*"
    assert paths.slice_glob("2024-01-15 10:23:45", "year") == "*/2024/*/*/*/*/*"
    with pytest.raises(ValueError):
        paths.parse_slice("2024-01-15 10:00:00", "week")
    with pytest.raises(ValueError):
        paths.parse_slice("2024/01/15", "day")


def test_slice_membership_follows_directories(spark):
    rows = [("0/2024/01/15/10/05/00.avro",), ("3/2024/01/15/11/00/00.avro",), ("1/2024/02/15/10/00/00.avro",),
            ("2/2023/01/15/10/00/00.avro",), ("bad-path",)]
    df = spark.createDataFrame(rows, "capture_file string")
    def n(depth):
        return df.where(paths.in_slice("capture_file", "2024-01-15 10:30:00", depth)).count()
    assert (n("hour"), n("day"), n("month"), n("year")) == (1, 2, 2, 3)


def test_times(spark):
    df = spark.createDataFrame([("1/2/2024 12:04:12 AM", "0/2024/01/02/00/05/30.avro", "2024-01-02T00:04:00.250")],
                               "e string, f string, c string")
    r = df.select(paths.enqueued_time("e").alias("e"), paths.file_time("f").alias("f"),
                  paths.commit_time("c").alias("c"), paths.partition_id("f").alias("p")).first()
    assert r["e"] == dt.datetime(2024, 1, 2, 0, 4, 12)
    assert r["f"] == dt.datetime(2024, 1, 2, 0, 5, 30)
    assert r["c"] == dt.datetime(2024, 1, 2, 0, 4, 0, 250000)
    assert r["p"] == 0


def test_values_keep_their_text(spark):
    # Bodies made up for the test.
    image = '{"schema_table":"A.B","x":1.50,"y":1e3,"z":100.0,"n":-7,"s":"a: 1.50, \\"2.0","o":{"b":2.50,"a":"1.0"}}'
    body = '{"message":{"data":%s,"beforeData":"{text","headers":{"operation":"UPDATE","transactionId":1.10}}}' % image
    records = capture_df(spark, capture_rows([body]))
    row = cdc.parse_envelope(records).first()
    assert row["data"] == {"schema_table": "A.B", "x": "1.50", "y": "1e3", "z": "100.0", "n": "-7", "s": 'a: 1.50, "2.0',
                           "o": '{"b":2.50,"a":"1.0"}'}
    assert (row["transactionId"], row["before_image"], row["has_before_data"]) == ("1.10", None, False)
    assert records.select(jv.json_path(F.col("Body").cast("string"), "$.message.data.o")).first()[0] == '{"b":2.50,"a":"1.0"}'
    event = '{"event_label":{"z":1.50,"a":[1,2]},"event_name":100.0,"event_action":"1.0","channel":0.00,"page_type":{"k":1,"k":2},"suffix_id":7}'
    wide = events.wide_table(capture_df(spark, capture_rows([event]))).first()
    assert [wide[c] for c in ("event_label", "event_name", "event_action", "channel", "page_type", "suffix_id")] == [
        '{"z":1.50,"a":[1,2]}', "100.0", "1.0", "NV", '{"k":1,"k":2}', "7"]


def test_body_status_of_odd_bodies(spark):
    bodies = {'{"a":1} more': "not_json", '{"a":1}{"b":2}': "not_json", '{"a":{"k":1,"k":2}}': "object", '{"a":01.5}': "not_json",
              "{'a':1} ": "not_json", '{"a":"} x"}': "object", '{"message":"text"}': "object", "[1]": "not_object", "7": "not_object",
              "[1] x": "not_json", '\ufeff{"a":1}': "not_json", ' {"a":1.5} ': "object", '{"event_name":{"k":1,"k":2}}': "object"}
    records = capture_df(spark, capture_rows(list(bodies)))
    for parsed in (cdc.parse_envelope(records), events.parse_events(records), decode.with_body_status(records)):
        assert [r[0] for r in parsed.orderBy("SequenceNumber").select("body_status").collect()] == list(bodies.values())
