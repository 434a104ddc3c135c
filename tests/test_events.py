"""Clickstream key and default rules on made-up events."""

import json

from capturelake.functions import jsonvalues as jv
from capturelake.operators import events
from helpers import capture_df, capture_rows


def test_defaults_and_literal_keys(spark):
    values = [None, "", 0, 0.0, False, [], {}, "0", "false", " ", [0], True, 768, -0.0]
    bodies = [json.dumps({"event_label": v, "dom.title": "T", "dom": {"title": "nested"}}) for v in values]
    bodies.append(json.dumps({"dom": {"title": "only nested"}}))
    parsed = events.parse_events(capture_df(spark, capture_rows(bodies)))
    wide = events.wide_rows(parsed).select("event_label", "dom_title", "event_name", "fullmsg").collect()
    labels = [r["event_label"] for r in wide]
    assert labels[:7] == ["NV"] * 7
    assert labels[7:13] == ["0", "false", " ", "[0]", "true", "768"]
    assert labels[13] == "NV"
    assert [r["dom_title"] for r in wide] == ["T"] * 14 + ["NV"]
    assert all(r["event_name"] == "NV" for r in wide)
    assert [r["fullmsg"] for r in wide] == bodies


def test_wide_table_columns():
    cols = events.event_columns()
    assert len(cols) == 48 and cols[-1] == "fullmsg" and cols.count("event_name") == 1
    assert "meta_msapplication_TileColor" in cols and "dom_viewport_height" in cols


def test_quarantine_reasons(spark):
    bodies = ["[]", "", None, '{"a": 1', '{"event_uuid": "u1"}']
    parsed = events.parse_events(capture_df(spark, capture_rows(bodies)))
    got = [r["reason"] for r in events.quarantine(parsed).orderBy("SequenceNumber").collect()]
    assert got == ["not_object", "empty", "empty", "not_json"]


def test_typed_fields(spark):
    bodies = [json.dumps({"event_uuid": "u", "event_timestamp": "2024-01-01T10:00:00.500Z", "logged_in_state": True,
                          "dom.viewport_width": 1280, "ut.visitor_id": "v"}),
              json.dumps({"event_uuid": 7, "logged_in_state": "true", "dom.viewport_width": "1280"})]
    ev = events.typed_events(events.parse_events(capture_df(spark, capture_rows(bodies)))).orderBy("SequenceNumber").collect()
    assert (ev[0]["event_uuid"], ev[0]["logged_in"], ev[0]["viewport_width"], ev[0]["visitor_id"]) == ("u", True, 1280, "v")
    assert (ev[1]["event_uuid"], ev[1]["logged_in"], ev[1]["viewport_width"]) == (None, False, None)
    assert jv.FALSY_JSON[0] == "null"
