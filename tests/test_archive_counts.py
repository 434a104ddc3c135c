"""Counts and filters over small archives of made-up messages, with expected rows written by hand."""

import datetime as dt
import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from capturelake.operators import events
from capturelake.plans import cdc_jobs, cdc_reports
from capturelake.sources import catalog
from helpers import capture_df, capture_rows, catalog_df, change

H10, H11 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
BODIES = [change("CRM.POLICY", "INSERT", {"K": 1, "D": "a"}), change("crm.Policy", "UPDATE", {"K": 1, "D": "b"}, {"K": 1, "D": "a"}),
          change("CRM.POLICY", "UPDATE", {"K": 1, "D": "b"}), change("REF.P", "REFRESH", {"K": "é"}),
          '{"message": {}}', "[1]", "", None, "{x"]
LATER = [change("CRM.POLICY", "DELETE", {"K": 1, "D": "b"}), change("REF.P", "delete", {"K": 2}), change("NO.FEED", "INSERT", {"K": 2})]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archive"))
    rows = capture_rows(BODIES) + capture_rows(LATER, hour="2024/01/01/11", start=20)
    capture_df(spark, rows).write.parquet(f"{path}/cdc_capture.parquet")
    capture_df(spark, capture_rows(['{"a": 1}', "[]"])).write.parquet(f"{path}/web_capture.parquet")
    catalog_df(spark, [("crm.policy", "t.policy", True, [("K", False), ("D", True)]), ("ref.p", "t.p", False, [("K", False)])]) \
        .write.parquet(f"{path}/feed_catalog.parquet")
    return path


def test_messages_of_one_table(spark, folder):
    got = cdc_reports.cdc_table_filter(spark, folder).orderBy("SequenceNumber").collect()
    assert [(r["SequenceNumber"], r["schema_table"], r["operation"]) for r in got] == [
        (1, "CRM.POLICY", "INSERT"), (2, "crm.Policy", "UPDATE"), (3, "CRM.POLICY", "UPDATE"), (20, "CRM.POLICY", "DELETE")]


def test_skipped_messages_are_counted(spark, folder):
    skipped = Observation()
    assert len(cdc_reports.cdc_data_messages(spark, folder, skipped).collect()) == 7
    assert skipped.get == {"empty": 2, "not_json": 1, "not_object": 1, "not_data": 1}


def test_rows_written_per_hour_and_target(spark, folder):
    got = {tuple(r) for r in cdc_jobs.rows_written(spark, folder).collect()}
    # The move gives two rows, one deleted; the update without a before image is set aside.
    assert got == {(H10, "t.policy", "append", 3, 1), (H10, "t.p", "overwrite", 1, 0),
                   (H11, "t.policy", "append", 1, 1), (H11, "t.p", "append", 1, 0)}


def test_rows_written_equal_the_rows_that_are_built(spark, sf001):
    from capturelake.plans import common
    _, _, rows, _ = cdc_jobs.hourly_rows(spark, common.cdc_capture(spark, sf001), common.feed_catalog(spark, sf001))
    built = rows.groupBy("slice_start", F.col("targetSourceImageTable").alias("target_table")).agg(
        F.count(F.lit(1)).alias("rows_written"), F.count(F.when(F.col("isDeleted") == "true", 1)).alias("deleted_rows"))
    counted = cdc_jobs.rows_written(spark, sf001).drop("write_mode")
    assert counted.exceptAll(built).isEmpty() and built.exceptAll(counted).isEmpty()


def test_feeds_that_share_a_target_are_refused(spark):
    with pytest.raises(ValueError, match="t.a"):
        catalog.check_catalog(catalog_df(spark, [("A", "t.a", False, [("X", False)]), ("B", "T.A", False, [("X", False)])]))
    # The second feed of one source never gets rows, so its target does not clash.
    catalog.check_catalog(catalog_df(spark, [("A", "t.a", False, [("X", False)]), ("a", "t.a", False, [("X", False)])]))


def test_event_numbers_keep_their_text(spark):
    long = "1234567890" * 4 + "1234"
    body = f'{{"event_label":{long},"event_name":0.00,"event_action":-0,"channel":-{long},"page_type":"-0","suffix_id":[-0,0.0]}}'
    parsed = events.with_written(events.parse_events(capture_df(spark, capture_rows([body]))))
    names = ("event_label", "event_name", "event_action", "channel", "page_type", "suffix_id")
    assert list(parsed.select(*[events.text_of(n) for n in names]).first()) == [long, "0.00", "-0", "-" + long, "-0", "[-0,0.0]"]
    assert list(parsed.select(*[events.default_value(n) for n in names]).first()) == [long, "NV", "NV", "-" + long, "-0", "[-0,0.0]"]
