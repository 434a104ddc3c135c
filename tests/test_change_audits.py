"""Field audits, retry counts, replays, compaction and campaign credit against plain versions, with made-up messages."""

import json
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from capturelake.plans import change_audits, common, compaction, event_reports, replay
from capturelake.plans.cdc_jobs import LOAD_SLICE, backfill
from capturelake.plans.erasure import QUARANTINE_TABLE
from capturelake.sinks.tables import TableSink
from capturelake.sources import capture
from helpers import capture_df, capture_rows, catalog_df, change

MISSING = "COL NOT IN SOURCE"
POLICIES = ("P", "p.log", True, [("POLICY_ID", False), ("START_DATE", True), ("N", False)])
FEEDS = [("M", "m.log", False, [("MEMBER_ID", False), ("N", False)]), POLICIES]


def policy_messages(seed, count=250):
    """Changes of a few policies, one of which takes most; many updates lack their before image."""
    rng, found = random.Random(seed), []
    for i in range(count):
        data = {"POLICY_ID": rng.choice([0, 0, 0, 1, 2, None]), "N": rng.choice(["a", "b", None])}
        if rng.random() < 0.8:
            data["START_DATE"] = rng.choice(["x", "y", None])
        before = rng.choice(["absent", None, {"POLICY_ID": data["POLICY_ID"], "START_DATE": "x", "N": "a"}])
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete"])
        found.append((f"{rng.randrange(4):010d}{i:05d}", op, data, before))
    return found


def text(value):
    return None if value is None else str(value)


def test_field_audit_lists_every_changed_field_once(spark, tables):
    messages = policy_messages(1)
    folder = tables([change("p", op, data, before, seq) for seq, op, data, before in messages] * 2, FEEDS)
    last, want, unknown = {}, set(), 0
    for seq, op, data, before in sorted(messages, key=lambda m: m[0]):
        key = data["POLICY_ID"]
        old = before if isinstance(before, dict) else last.get(key)
        if op == "UPDATE" and old is None:
            unknown += 1
        elif op == "UPDATE":
            source = "before_image" if isinstance(before, dict) else "previous_change"
            for c in ("POLICY_ID", "START_DATE", "N"):
                pair = text(old.get(c, MISSING)), text(data.get(c, MISSING))
                if pair[0] != pair[1]:
                    want.add((text(key), seq, c, *pair, source))
        last[key] = None if op == "DELETE" else data
    counted = Observation("unknown")
    rows = change_audits.cdc_field_change_audit(spark, folder, counted).drop("feed_pos", "changed_at").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want) and unknown > 0
    assert counted.get["updates"] == unknown


def test_replay_recovers_updates_once(spark, tables):
    messages = policy_messages(2)
    folder = tables([change("P", op, data, before, seq) for seq, op, data, before in messages], FEEDS)
    last, want, left = {}, Counter(), 0
    for seq, op, data, before in sorted(messages, key=lambda m: m[0]):
        key = data["POLICY_ID"]
        if op == "UPDATE" and not (isinstance(before, dict) and "START_DATE" in data):
            old = last.get(key) if key is not None else None
            if old and "START_DATE" in old and "START_DATE" in data:
                want[seq, "false", data["START_DATE"], data["N"]] += 1
                if old["START_DATE"] != data["START_DATE"]:
                    want[seq, "true", old["START_DATE"], old["N"]] += 1
            else:
                left += 1
        last[key] = None if op == "DELETE" else data
    fields = ("audit_msg_changeSequence", "isDeleted", "START_DATE", "N")
    assert Counter(map(tuple, replay.cdc_replay_bad_updates(spark, folder).select(*fields).collect())) == want

    root = tempfile.mkdtemp()
    sink = TableSink(spark, f"{root}/tables", "_replayed")
    records, feeds = common.cdc_capture(spark, folder), common.feed_catalog(spark, folder)
    backfill(spark, records, feeds, sink, f"{root}/work", QUARANTINE_TABLE)
    routed, feed = common.feed_messages(spark, folder, 1)
    held = sink.read(QUARANTINE_TABLE).collect()
    assert replay.replay(sink, feed, routed, f"{root}/a") == want.total()
    assert sink.read(QUARANTINE_TABLE).count() == left
    assert replay.replay(sink, feed, routed, f"{root}/b") == 0
    # As if the first replay had stopped before it cleaned the quarantine.
    sink.replace_table(spark.createDataFrame(held, sink.read(QUARANTINE_TABLE).schema), QUARANTINE_TABLE)
    assert replay.replay(sink, feed, routed, f"{root}/c") == 0
    assert sink.read(feed.target_table).where(F.col(LOAD_SLICE) == replay.REPLAYED).count() == want.total()


def test_retries_and_copies_are_told_apart(spark):
    rng, rows = random.Random(3), []
    bodies = [change("M", "INSERT", {"MEMBER_ID": i}, seq=str(i)) for i in range(6)]
    bodies += [change("P", "UPDATE", {"POLICY_ID": i, "START_DATE": "x"}, {"START_DATE": "y"}, seq=f"9{i}") for i in range(3)]
    bodies += [change("P", "UPDATE", {"POLICY_ID": 9, "START_DATE": "x"}, seq="99"), "not json"]
    for n in range(200):  # The first body makes up half of all records.
        body = bodies[0] if rng.random() < 0.5 else rng.choice(bodies)
        row = capture_rows([body], f"2024/01/01/{10 + n % 3}", partition=rng.randrange(2), start=n)
        rows += row * rng.choice([1, 1, 1, 3])
    folder = tempfile.mkdtemp()
    capture_df(spark, rows).write.parquet(f"{folder}/cdc_capture.parquet")
    catalog_df(spark, FEEDS).write.parquet(f"{folder}/feed_catalog.parquet")
    first, seen, want = {}, set(), defaultdict(lambda: [0, 0, 0])
    for file, number, _, _, body in sorted(rows, key=lambda r: r[1]):
        where = file.split("/")[0], body
        first.setdefault(where, number)
        message = json.loads(body)["message"] if body != b"not json" else None
        if message is None or ("beforeData" not in message and message["headers"]["operation"] == "UPDATE"):
            continue
        each = 2 if "beforeData" in message else 1
        counts = want[int(file.split("/")[4]), "p.log" if each == 2 else "m.log"]
        counts[0] += each
        if (file, number) in seen:
            counts[2] += each
        elif number > first[where]:
            counts[1] += each
        seen.add((file, number))
    got = change_audits.capture_retry_impact(spark, folder).collect()
    assert {(r["slice_start"].hour, r["target_table"]): [r["change_rows"], r["retry_rows"], r["copy_rows"]] for r in got} == want
    assert all(r["retry_share"] == r["retry_rows"] / r["change_rows"] for r in got)


def test_compaction_keeps_every_record_in_its_hour(spark):
    root, rng, wanted = tempfile.mkdtemp(), random.Random(4), Counter()
    schema = "SequenceNumber bigint, Offset string, EnqueuedTimeUtc string, Properties map<string,string>, Body binary"
    for partition, hour, minute in [(0, 10, 0), (0, 10, 5), (0, 10, 10), (0, 11, 0), (1, 10, 0), (1, 10, 5)]:
        rows = [(i, "o", None, rng.choice([None, {}, {"a": "1", "b": None}]), rng.choice([None, b"", b"x" * (90 if partition else 5)])) for i in range(8)] * 2
        spark.createDataFrame(rows, schema).coalesce(1).write.format(capture.avro_format(spark)).save(f"{root}/old/{partition}/2024/01/01/{hour:02d}/{minute:02d}")
        wanted.update((partition, hour, r[0], str(r[3]), r[4]) for r in rows)
    report = compaction.compact_archive(spark, f"{root}/old", f"{root}/new", file_bytes=300).collect()
    assert {(r["partition_id"], r["slice_start"].hour): (r["records"], r["files_before"]) for r in report} == {(0, 10): (48, 3), (0, 11): (16, 1), (1, 10): (32, 2)}
    assert all(r["files_after"] <= r["files_before"] and (r["partition_id"] or r["files_after"] == 1) for r in report)
    new = capture.scan_avro(spark, f"{root}/new", fields=("*",))
    got = Counter((int(r[0].split("/")[0]), int(r[0].split("/")[4]), r["SequenceNumber"], str(r["Properties"]), r["Body"] if r["Body"] is None else bytes(r["Body"]))
                  for r in new.collect())
    assert got == wanted
    assert capture.slice_files(spark, f"{root}/new", "2024-01-01 10:00:00", "hour").count() == 80
    lost = new.where("SequenceNumber <> 3 or Body is not null")
    assert compaction.differing_records(new, new).isEmpty() and (lost.count() == new.count() or not compaction.differing_records(new, lost).isEmpty())


@pytest.fixture
def touches(spark):
    rng, found = random.Random(5), []
    queries = ["utm_campaign=a", "x=1&utm_campaign=b&utm_campaign=a", "utm_campaign=&utm_campaign=a", "xutm_campaign=a", "utm_campaign=%41", "", 7, None]
    for i in range(300):
        found.append({"event_uuid": f"u{rng.randrange(10**6):06d}-{i}", "event_timestamp": f"2024-01-0{rng.randrange(1, 4)}T0{rng.randrange(4)}:00:00Z",
                      "event_name": rng.choice(["join_submit", "view", "view"]), "ut.visitor_id": rng.choice(["hot", "hot", "v1", "v2", "v3", "v4", "", None]),
                      "dom.query_string": rng.choice(queries)})
    found += [{**found[0], "event_uuid": "only", "ut.visitor_id": "new", "event_name": "join_submit", "dom.query_string": ""}]
    folder = tempfile.mkdtemp()
    capture_df(spark, capture_rows([json.dumps(e) for e in found + found[:50]])).write.parquet(f"{folder}/web_capture.parquet")
    return found, folder


def test_campaigns_get_credit_for_first_and_last_touch(spark, touches):
    found, folder = touches
    campaigns = {"utm_campaign=a": "a", "x=1&utm_campaign=b&utm_campaign=a": "b", "utm_campaign=%41": "%41"}
    want, visitors, seen, joins = defaultdict(lambda: [0, 0, 0, 0]), set(), defaultdict(list), 0
    for e in sorted(found, key=lambda e: (e["event_timestamp"], e["event_uuid"])):
        visitor, campaign = e["ut.visitor_id"], campaigns.get(e["dom.query_string"])
        if not visitor:
            continue
        if campaign:
            seen[visitor].append(campaign)
            want[campaign][0] += 1
            want[campaign][1] += (campaign, visitor) not in visitors
            visitors.add((campaign, visitor))
        if e["event_name"] == "join_submit":
            joins += 1
            want[(seen[visitor] or ["(none)"])[-1]][2] += 1
            want[(seen[visitor] or ["(none)"])[0]][3] += 1
    got = event_reports.event_campaign_attribution(spark, folder).collect()
    assert {r["campaign"]: list(r)[1:] for r in got} == want
    assert sum(r["last_touch_joins"] for r in got) == sum(r["first_touch_joins"] for r in got) == joins
