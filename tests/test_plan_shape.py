"""Plans stay in the JVM, parse each body once and read only the columns they need."""

import pathlib

import pytest
from capturelake.plans import cdc_reports as cr
from capturelake.plans import event_jobs
from capturelake.plans import event_reports as er
from capturelake.session import checkpoint_root

QUERIES = [cr.cdc_feed_change_rows, cr.cdc_current_state, cr.cdc_discover, er.event_sessions, er.event_funnel,
           cr.cdc_scd2_history]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_one_parse(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = plan.count("cdc_capture.parquet") + plan.count("web_capture.parquet")
    parses = plan.count("from_json(StructField(message") + plan.count("from_json(StructField(event_action")
    assert parses <= scans


def test_event_backfill_keeps_no_copy_of_parsed_bodies(spark, sf001):
    kept = lambda: set(pathlib.Path(checkpoint_root(spark)).glob("*/rdd-*"))
    before = kept()
    days = event_jobs.event_backfill_slices(spark, sf001).collect()
    assert kept() == before and sum(r["rows_written"] for r in days) > 0


def test_texts_of_events_do_not_come_from_variants(spark, sf001):
    columns = er.event_default(spark, sf001)
    assert "cast(ev#" not in _plan(columns)
