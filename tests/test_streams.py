"""Streams over several batches, and restarts, with made-up events."""

import json
import os
import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.classic.dataframe import DataFrame

from capturelake.operators.graph import connected_components
from capturelake.plans import event_jobs
from capturelake.sinks.tables import TableSink
from capturelake.sources import capture, catalog
from capturelake.streaming import streams
from helpers import capture_df, capture_rows


def write_archive(spark, archive, files):
    """One capture file per list of event bodies."""
    for minute, bodies in enumerate(files):
        capture_df(spark, capture_rows([json.dumps(b) for b in bodies], start=100 * minute)).selectExpr(
            "SequenceNumber", "Offset", "EnqueuedTimeUtc", "cast(null as array<struct<key:string,value:string>>) Properties", "Body"
        ).coalesce(1).write.format(capture.avro_format(spark)).save(f"{archive}/0/2024/01/01/10/{minute:02d}")


def test_every_batch_of_the_event_stream_stays(spark):
    root = tempfile.mkdtemp()
    archive = f"{root}/archive"
    write_archive(spark, archive, [[{"event_name": "view", "page_name": f"p{minute}-{i}"} for i in range(3)] for minute in range(6)])
    sink = TableSink(spark, f"{root}/warehouse", "_batches")
    writer = streams.wide_table_stream(streams.capture_stream(spark, archive, 2), sink, "web.page_events", f"{root}/quarantine")
    streams.run(writer, f"{root}/checkpoint")
    rows = event_jobs.table_rows(sink, "web.page_events").collect()
    assert sorted(r["page_name"] for r in rows) == sorted(f"p{m}-{i}" for m in range(6) for i in range(3))


def test_a_restarted_stream_catches_up_in_one_batch_when_limited_by_bytes(spark):
    root = tempfile.mkdtemp()
    write_archive(spark, f"{root}/archive", [[{"event_name": "view", "page_name": f"p{minute}"}] for minute in range(7)])
    sink = TableSink(spark, f"{root}/warehouse", "_catch_up")

    def writer(**limit):
        return streams.wide_table_stream(streams.capture_stream(spark, f"{root}/archive", **limit), sink, "web.page_events", f"{root}/quarantine")
    streams.run(writer(max_files_per_trigger=3), f"{root}/checkpoint", available_now=False, max_batches=1)
    streams.run(writer(max_bytes_per_trigger=1 << 20), f"{root}/checkpoint")
    assert sorted(r["page_name"] for r in event_jobs.table_rows(sink, "web.page_events").collect()) == [f"p{m}" for m in range(7)]
    assert len([c for c in os.listdir(f"{root}/checkpoint/commits") if c.isdigit()]) <= 3


def test_the_event_stream_keeps_no_copy_of_parsed_bodies(spark, monkeypatch):
    root = tempfile.mkdtemp()
    write_archive(spark, f"{root}/archive", [[{"event_name": "view", "page_name": "p"}, ["made up: not an object"]]])
    kept = []
    monkeypatch.setattr(DataFrame, "persist", lambda df, *level: kept.append(df) or df)
    sink = TableSink(spark, f"{root}/warehouse", "_not_kept")
    streams.run(streams.wide_table_stream(streams.capture_stream(spark, f"{root}/archive"), sink, "web.page_events", f"{root}/quarantine"),
                f"{root}/checkpoint")
    assert event_jobs.table_rows(sink, "web.page_events").count() == 1
    assert [r["reason"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["not_object"]
    assert not kept


def test_windows_close_at_the_watermark_and_open_ones_are_in_the_state(spark):
    rng, root, start = random.Random(6), tempfile.mkdtemp(), datetime(2024, 1, 1)
    files = []
    for batch in range(5):  # Each file starts a day after the one before it; gaps of exactly 30 minutes are frequent.
        times = [start + timedelta(days=batch, minutes=10 * rng.randrange(100)) for _ in range(40)]
        files.append([{"event_timestamp": t.isoformat() + "Z", "event_name": rng.choice(["view", "click"]), "ut.visitor_id": rng.choice(["a", "a", "b", ""])}
                      for t in times])
    write_archive(spark, f"{root}/archive", files)

    def both(build, still_open, name):
        def writer():
            return streams.appended_writer(build(streams.capture_stream(spark, f"{root}/archive", 1)), f"{root}/{name}/out")
        streams.run(writer(), f"{root}/{name}/checkpoint", available_now=False, max_batches=2)
        streams.run(writer(), f"{root}/{name}/checkpoint")
        closed = [tuple(r) for r in spark.read.parquet(f"{root}/{name}/out").drop("batch").collect()]
        rest = [tuple(r) for r in still_open(spark, f"{root}/{name}/checkpoint").collect()]
        assert closed and rest
        return sorted(closed + rest)

    events = [(datetime.fromisoformat(e["event_timestamp"][:-1]), e) for f in files for e in f]
    records, views = Counter(t for t, _ in events), Counter(t for t, e in events if e["event_name"] == "view")
    assert both(streams.windowed_counts, streams.open_windowed_counts, "counts") == \
        sorted((t, t + timedelta(minutes=10), n, views[t]) for t, n in records.items())
    sessions = []
    for t, visitor in sorted(((t, e["ut.visitor_id"]) for t, e in events if e["ut.visitor_id"]), key=lambda e: (e[1], e[0])):
        if sessions and sessions[-1][0] == visitor and t < sessions[-1][2]:
            sessions[-1][2:] = [t + timedelta(minutes=30), sessions[-1][3] + 1]
        else:
            sessions.append([visitor, t, t + timedelta(minutes=30), 1])
    assert both(streams.session_windows, streams.open_sessions, "sessions") == sorted(map(tuple, sessions))


def test_a_stream_keeps_its_state_in_few_partitions(spark):
    root, name = tempfile.mkdtemp(), "spark.sql.shuffle.partitions"
    write_archive(spark, f"{root}/archive", [[{"event_timestamp": "2024-01-01T10:00:00Z", "event_name": "view"}]])
    before = spark.conf.get(name)
    spark.conf.set(name, "60")
    try:
        counts = streams.windowed_counts(streams.capture_stream(spark, f"{root}/archive"))
        streams.run(streams.appended_writer(counts, f"{root}/out"), f"{root}/checkpoint")
        assert spark.conf.get(name) == "60"
    finally:
        spark.conf.set(name, before)
    kept = [p for p in os.listdir(f"{root}/checkpoint/state/0") if p.isdigit()]
    assert 0 < len(kept) <= streams.PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    assert [r["records"] for r in streams.open_windowed_counts(spark, f"{root}/checkpoint").collect()] == [1]


def test_long_chain_is_one_component(spark):
    # The smallest node of each half lies in the middle of the chain, far from its ends.
    order = [*range(1000, 1150), 0, *range(2000, 2151)]
    edges = [(f"n{a:05d}", f"n{b:05d}") for a, b in zip(order, order[1:])] + [("x", "x"), ("x", None)]
    got = connected_components(spark, spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r["component"] for r in got if r["node"] != "x"} == {"n00000"} and len(got) == len(order) + 1


def test_catalog_file(spark):
    path = os.path.join(tempfile.mkdtemp(), "feeds.json")
    feed = {"sourceTableName": "A.B", "targetSourceImageTable": "a.b", "isBusinessDateUpdatePossible": False,
            "schema": [{"columnName": "K", "isBusinessDate": False}]}
    with open(path, "w") as f:
        json.dump({"feedList": [{"feed": feed}, {"feed": feed | {"sourceTableName": "C.D"}}]}, f)
    feeds = catalog.load_feeds(catalog.read_catalog_json(spark, path))
    assert [(f.feed_pos, f.source_table, list(f.columns)) for f in feeds] == [(0, "A.B", ["K"]), (1, "C.D", ["K"])]
