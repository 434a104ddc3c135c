"""Change rules on small made-up messages."""

import json

from pyspark.sql import functions as F

from capturelake.operators import cdc
from capturelake.sources import catalog
from helpers import capture_df, capture_rows, catalog_df, change

FEEDS = [("sales.orders", "s.orders_log", True, [("K", False), ("D", True), ("V", False)]),
         ("SALES.CUST", "s.cust_log", False, [("K", False), ("D", True), ("V", False)]),
         ("Sales.Orders", "s.orders_log_v2", False, [("K", False)])]


def rows_for(spark, bodies):
    cap = capture_df(spark, capture_rows(bodies))
    cat = catalog_df(spark, FEEDS)
    flagged = cdc.with_change_flags(cdc.route(cdc.data_messages(cdc.parse_envelope(cap)), catalog.routing_table(cat)))
    rows = cdc.expand_changes(flagged).select("feed_pos", "SequenceNumber", "values", "isDeleted", "audit_msg_operation")
    return flagged, sorted(rows.collect(), key=lambda r: (r["SequenceNumber"], r["isDeleted"]))


def test_body_status(spark):
    bodies = ['{"message": {}}', "{x", "[1]", "", None, "﻿{\"a\": 1}", '{"message": "text"}', '{"other": 1}',
              "{'a': 1}", change("SALES.ORDERS", "INSERT", {"K": 1, "D": "d"})]
    env = cdc.parse_envelope(capture_df(spark, capture_rows(bodies)))
    got = [(r["body_status"], r["is_data"]) for r in
           env.select("SequenceNumber", "body_status", cdc.is_data_message().alias("is_data")).orderBy("SequenceNumber").collect()]
    assert [g[0] for g in got] == ["object", "not_json", "not_object", "empty", "empty", "not_json", "object",
                                   "object", "not_json", "object"]
    assert [bool(g[1]) for g in got] == [False] * 9 + [True]


def test_update_date_rules(spark):
    bodies = [
        change("sales.ORDERS", "UPDATE", {"K": 1, "D": None}, {"K": 1, "D": None}),            # null = null: one row
        change("SALES.ORDERS", "UPDATE", {"K": 2, "D": "2024-01-02"}, {"K": 2, "D": None}),    # null vs value: move
        change("SALES.CUST", "UPDATE", {"K": 3, "D": "b"}, {"K": 3, "D": "a"}),                # no tracking: one row
        change("SALES.ORDERS", "UPDATE", {"K": 4, "D": "b", "V": 9}, {"K": 4, "D": "a"}),      # before lacks V
        change("SALES.ORDERS", "UPDATE", {"K": 5, "D": "b"}),                                  # no before: bad row
        change("SALES.ORDERS", "delete", {"K": 6, "D": "b"}),                                  # lower case: live
        change("SALES.ORDERS", "DELETE", {"K": 7, "D": "b"}),
        change("SALES.ORDERS", "OTHER", {"K": 8, "D": "b"}),
    ]
    flagged, rows = rows_for(spark, bodies)
    by_seq = {}
    for r in rows:
        by_seq.setdefault(r["SequenceNumber"], []).append((r["values"], r["isDeleted"]))
    assert by_seq[1] == [(["1", None, "COL NOT IN SOURCE"], "false")]
    assert by_seq[2] == [(["2", "2024-01-02", "COL NOT IN SOURCE"], "false"), (["2", None, "COL NOT IN SOURCE"], "true")]
    assert by_seq[3] == [(["3", "b", "COL NOT IN SOURCE"], "false")]
    assert by_seq[4] == [(["4", "b", "9"], "false"), (["4", "a", "COL NOT IN SOURCE"], "true")]
    assert 5 not in by_seq
    assert by_seq[6] == [(["6", "b", "COL NOT IN SOURCE"], "false")]
    assert by_seq[7] == [(["7", "b", "COL NOT IN SOURCE"], "true")]
    assert by_seq[8] == [(["8", "b", "COL NOT IN SOURCE"], "false")]
    bad = cdc.quarantine_rows(flagged).collect()
    assert [(b["SequenceNumber"], b["reason"]) for b in bad] == [(5, "before_image_not_object")]
    # Both rows of a move share the audit values, including the operation.
    assert {r["audit_msg_operation"] for r in rows if r["SequenceNumber"] == 2} == {"UPDATE"}


def test_before_image_must_be_an_object(spark):
    # Made-up bodies whose before image is text, a list, a number, null, missing or an empty object.
    images = [json.dumps('{"K": 1, "D": "a"}'), "[1]", "7", "null", None, "{}"]
    bodies = ['{"message": {"data": {"schema_table": "SALES.ORDERS", "K": 1, "D": "b"}, %s"headers": {"operation": "UPDATE"}}}'
              % ("" if i is None else f'"beforeData": {i}, ') for i in images]
    flagged, rows = rows_for(spark, bodies)
    assert not rows
    assert [r["bad_reason"] for r in flagged.orderBy("SequenceNumber").collect()] == [
        *["before_image_not_object"] * 5, "before_image_lacks_business_date"]


def test_projection_values(spark):
    body = json.dumps({"message": {"data": {"schema_table": "SALES.ORDERS", "K": "", "d": 1, "V": {"b": 1, "a": [1.5, True]}},
                                   "headers": {"operation": "INSERT", "changeSequence": "1"}}})
    dup = '{"message": {"data": {"schema_table": "SALES.ORDERS", "K": 0, "K": 5, "D": false, "V": null}, "headers": {"operation": "INSERT", "changeSequence": "2"}}}'
    _, rows = rows_for(spark, [body, dup])
    assert rows[0]["values"] == ["", "COL NOT IN SOURCE", '{"b":1,"a":[1.5,true]}']
    assert rows[1]["values"] == ["5", "false", None]
    # Routing ignores case and the first of two matching feeds wins.
    assert {r["feed_pos"] for r in rows} == {0}


def test_routing_skips_unconfigured_and_case(spark):
    bodies = [change("OTHER.T", "INSERT", {"K": 1}), change("Sales.Cust", "INSERT", {"K": 2})]
    flagged, rows = rows_for(spark, bodies)
    assert [(r["feed_pos"], r["SequenceNumber"]) for r in rows] == [(1, 2)]


def test_catalog_validation(spark):
    cat = catalog_df(spark, [("A", "t.a", True, [("X", False)]), (" a ", "t.b", False, [("X", True), ("x", False)]),
                             ("B", "t.c", True, [("X", True), ("Y", True)]), ("C", "t.d", False, [])])
    got = sorted((r["feed_pos"], r["problem"]) for r in catalog.validate_catalog(cat).collect())
    assert got == [(0, "no_business_date"), (1, "duplicate_column"), (1, "duplicate_source"), (1, "flag_ignored"),
                   (2, "several_business_dates"), (3, "empty_schema")]
    import pytest
    with pytest.raises(ValueError):
        catalog.check_catalog(cat)
    cols = catalog.catalog_columns(cat).where("feed_pos = 2").orderBy("column_pos").collect()
    assert [c["business_date"] for c in cols] == [True, False]
