"""As-of images, reloads and erasure against plain versions, with made-up messages."""

import random
import tempfile

from capturelake.plans import erasure, state_reports
from capturelake.plans.cdc_jobs import backfill
from capturelake.sinks.tables import TableSink
from helpers import change

FEEDS = [("M", "m.log", False, [("MEMBER_ID", False), ("N", False)]),
         ("P", "p.log", False, [("POLICY_ID", False), ("MEMBER_ID", False), ("PRODUCT_CODE", False)]),
         ("C", "c.log", False, [("CLAIM_ID", False), ("POLICY_ID", False)])]


def test_claims_see_their_policy_as_it_was(spark, tables):
    rng, messages = random.Random(4), []
    for i in range(300):  # Policy 0 takes two thirds of all changes and claims.
        policy, seq = rng.choice([0, 0, 1, 2, 3, 4]), f"{rng.randrange(4):010d}{i:05d}"
        if rng.random() < 0.5:
            messages.append((seq, "C", "INSERT", {"CLAIM_ID": rng.randrange(60), "POLICY_ID": policy}, "absent"))
        else:
            op = rng.choice(["INSERT", "UPDATE", "DELETE", "delete"])
            before = {"POLICY_ID": policy, "PRODUCT_CODE": f"b{i}"} if rng.random() < 0.6 else rng.choice([None, "absent"])
            messages.append((seq, "P", op, {"POLICY_ID": policy, "PRODUCT_CODE": f"p{i}"}, before))
    messages.append(("99", "C", "INSERT", {"CLAIM_ID": 900}, "absent"))
    folder = tables([change(t.lower() if i % 2 else t, op, data, before, seq) for i, (seq, t, op, data, before) in enumerate(messages)] * 2, FEEDS)
    want, policies = {}, sorted((m for m in messages if m[1] == "P"), key=lambda m: m[0])
    for seq, table, _, data, _ in sorted(messages, key=lambda m: m[0]):
        if table == "C" and str(data["CLAIM_ID"]) not in want:
            mine = [m for m in policies if m[3]["POLICY_ID"] == data.get("POLICY_ID")]
            earlier, image = [m for m in mine if m[0] < seq], None
            if earlier:
                image = None if earlier[-1][2] == "DELETE" else earlier[-1][3]
            elif mine:
                image = mine[0][3] if mine[0][2] == "DELETE" else mine[0][4] if isinstance(mine[0][4], dict) else None
            want[str(data["CLAIM_ID"])] = (str(data.get("POLICY_ID", "COL NOT IN SOURCE")), image is not None, image and image["PRODUCT_CODE"])
    got = state_reports.cdc_claim_policy_as_of(spark, folder).collect()
    assert {r["CLAIM_ID"]: (r["POLICY_ID"], r["policy_found"], r["PRODUCT_CODE"]) for r in got} == want and len(got) == len(want)


def test_reload_replaces_its_feed(spark, tables):
    def reload(key, seq, minute):
        return change("M", "REFRESH", {"MEMBER_ID": key, "N": seq}, seq=seq, ts=f"2024-01-01T10:{minute:02d}:00.000")
    bodies = [change("M", "INSERT", {"MEMBER_ID": 1, "N": "old"}, seq="01"), reload(2, "02", 0), reload(3, "03", 9), reload(3, "04", 20), reload(4, "05", 30),
              change("m", "DELETE", {"MEMBER_ID": 4}, seq="06"), change("M", "INSERT", {"MEMBER_ID": None}, seq="07"), change("P", "INSERT", {"POLICY_ID": 1}, seq="00")]
    rows = state_reports.cdc_current_state_all_feeds(spark, tables(bodies + bodies[:2], FEEDS)).collect()
    got = {(r["feed_pos"], r["key_value"]): [tuple(v) for v in r["row_values"]] for r in rows}
    missing = "COL NOT IN SOURCE"
    assert got == {(0, "3"): [("MEMBER_ID", "3"), ("N", "04")], (0, None): [("MEMBER_ID", None), ("N", missing)],
                   (1, "1"): [("POLICY_ID", "1"), ("MEMBER_ID", missing), ("PRODUCT_CODE", missing)]}


def test_erasure_rewrites_only_touched_partitions(spark, tables):
    feeds = [FEEDS[0], ("P", "p.log", True, [("POLICY_ID", False), ("MEMBER_ID", False), ("D", True)]), FEEDS[2]]
    bodies = [change("M", "INSERT", {"MEMBER_ID": 1}, seq="01"), change("M", "DELETE", {"MEMBER_ID": 1}, seq="02"),
              change("M", "INSERT", {"MEMBER_ID": 2}, seq="03"), change("M", "DELETE", {"MEMBER_ID": 2}, seq="04"),
              change("M", "INSERT", {"MEMBER_ID": 2}, seq="05"), change("C", "INSERT", {"CLAIM_ID": 1}, seq="06"),
              change("P", "INSERT", {"POLICY_ID": 1, "MEMBER_ID": 1, "D": "x"}, seq="07"), change("P", "UPDATE", {"POLICY_ID": 1, "MEMBER_ID": 1}, seq="08"),
              change("P", "UPDATE", {"POLICY_ID": 2, "MEMBER_ID": 2}, seq="09"), change("P", "INSERT", {"POLICY_ID": 3, "MEMBER_ID": None, "D": "x"}, seq="10")]
    folder = tables(bodies, feeds)
    report = {tuple(r) for r in erasure.cdc_erase_deleted_members(spark, folder).collect()}
    assert report == {("m.log", 5, 2, 3), ("p.log", 2, 1, 1), ("c.log", 1, 0, 1)}
    root = tempfile.mkdtemp()
    sink = TableSink(spark, f"{root}/tables", "_erased")
    backfill(spark, spark.read.parquet(f"{folder}/cdc_capture.parquet"), spark.read.parquet(f"{folder}/feed_catalog.parquet"), sink, f"{root}/work",
             erasure.QUARANTINE_TABLE, ("MEMBER_ID",))
    keys = spark.createDataFrame([("1",)], "erased string")
    assert erasure.erase(sink, erasure.QUARANTINE_TABLE, "MEMBER_ID", keys, f"{root}/a") == (2, 1)
    assert [r["MEMBER_ID"] for r in sink.read(erasure.QUARANTINE_TABLE).collect()] == ["2"]
    assert erasure.erase(sink, erasure.QUARANTINE_TABLE, "MEMBER_ID", keys, f"{root}/b") == (1, 0)
