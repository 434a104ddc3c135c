"""Operators that look at one text at a time, against plain readings of their rules."""

import hashlib
import re
from collections import Counter

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from capturelake.llm import licence_scan, line_spread, pii_spans, quality_rules

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def fits(kind, match):
        d = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 12 <= len(d) <= 19 and sum(sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(d[::-1])) % 10 == 0
        return kind != "phone" or 9 <= len(d) <= 15

    found = [(m.start(), n, m.end(), kind) for n, (kind, p) in enumerate(KINDS.items()) for m in re.finditer(p, text or "")
             if fits(kind, m.group())]
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def check_personal_data(docs):
    texts = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in docs.select("doc_id", "text").collect())
    got = pii_spans.personal_data(docs).select("doc_id", "base", "spans", pii_spans.written("base").alias("w")).collect()
    assert len(got) == len(texts)
    by_id = {}
    for r in got:
        by_id.setdefault(r["doc_id"], []).append(r)
    for missing, doc_id, text in texts:
        if not missing:
            for r in by_id[doc_id]:
                assert [tuple(s) for s in r["base"]] == plain_spans(text), text[:200]
                assert r["w"] == ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
                assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]}


def test_personal_data_in_odd_rows(odd_docs, no_docs):
    check_personal_data(odd_docs)
    assert pii_spans.personal_data(no_docs).count() == 0


def test_personal_data_in_a_corpus(spark, sf01):
    check_personal_data(spark.read.parquet(f"{sf01}/documents.parquet"))


def test_digest_of_no_spans(spark, odd_docs):
    assert hashlib.sha256(b"").hexdigest() == odd_docs.select(pii_spans.F.sha2(pii_spans.F.lit(""), 256)).first()[0]


def test_redaction(spark):
    # Invented contact data.
    docs = spark.createDataFrame([(1, "é write to me@here.example or +1 (212) 555-0100."), (2, None), (3, "nothing")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in pii_spans.redacted(docs).collect()} == {
        1: "é write to [EMAIL] or [PHONE].", 2: None, 3: "nothing"}


def test_hidden_personal_data_is_added(spark):
    # Invented contact data and keys.
    rows = [(i, f"Ask user{i}@host{i % 7}.example or +1 (212) 555-{1000 + i} today. Items from 100 200 {300 + i} and order {i} 1234 5678 99, x@y{i} too.")
            for i in range(300)]
    odd = {1000: ("Ask name [at] host [dot] org today", "Ask [EMAIL] today"), 1001: ("reach us: 1 (212) 555-0100 today", "reach us: [PHONE] today"),
           1002: ("phone 212 555 0100", "phone [PHONE]"), 1003: ("api_key = 'a1B2c3D4e5F6g7H8i9J0k1'", "api_key = '[SECRET]'"),
           1004: ("mail to name(at)host.org", "mail to [EMAIL]"), 1005: ("on 2024-01-05 10 of 12 came", "on 2024-01-05 10 of 12 came")}
    docs = spark.createDataFrame(rows + [(i, t) for i, (t, _) in odd.items()], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pii_spans.redacted(docs).collect()}
    assert {i: got[i] for i in odd} == {i: clean for i, (_, clean) in odd.items()}
    assert got[7] == "Ask [EMAIL] or [PHONE] today. Items from 100 200 307 and order 7 1234 5678 99, x@y7 too."


def test_trees_learn_from_every_settled_proposal(spark):
    # Made-up proposals; those of personal data come last in the order of draws.
    rows = spark.range(24_001).selectExpr(
        "string(id) key", "struct('number' kind, int(id) start) p", "false covered", "id draw",
        "case when id < 20000 then 0d when id < 24000 then 1d end label", "array(double(id >= 20000), double(id % 5)) numbers")
    described = rows.withColumn("features", array_to_vector("numbers"))
    assert [r["key"] for r in pii_spans.accepted_by_trees(described).collect()] == ["24000"]


def test_every_settled_proposal_sets_the_thresholds(spark):
    # Made-up proposals that look alike: every fourth draw is right, of the others two in three.
    rows = spark.range(12_001).selectExpr(
        "string(id) key", "struct('number' kind, int(id) start) p", "false covered", "id draw",
        "case when id = 12000 then null when id % 4 = 0 or id % 3 > 0 then 1d else 0d end label", "array(1d) numbers")
    described = rows.withColumn("features", array_to_vector("numbers"))
    accepted = pii_spans.accepted_by_trees(described)
    assert accepted is None or accepted.isEmpty()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), sum(x in lines[:i] for i, x in enumerate(lines)),
            len(covered))


def test_quality_measures(spark, sf01, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text", "source").unionByName(spark.read.parquet(f"{sf01}/documents.parquet").selectExpr(
        "doc_id + 1000 doc_id", "text", "source"))
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    got = quality_rules.quality_verdicts(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is not None:
            want = plain_measures(texts[r["doc_id"]])
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
            assert r["base_failed"] == (want[0] < 50 or 2 * want[4] > want[0])
            assert not (r["base_failed"] and r["kept"])
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_boilerplate_lines_go_and_copies_stay(spark):
    words = [f"w{i}" for i in range(60)]
    unlike = [(i, "shared banner line\n" + " ".join(f"{w}x{i}" for w in words), "h") for i in range(12)]
    depleted = [(50, "shared banner line\n" * 20 + "own", "h")]
    copies = [(100 + i, " ".join(words) + "\ncopied closing line", "h") for i in range(30)]
    docs = spark.createDataFrame(unlike + depleted + copies, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in quality_rules.without_low_quality(docs).collect()}
    assert set(kept) == {*range(12), *range(100, 130)}
    assert all("banner" not in t for t in kept.values()) and kept[100].endswith("copied closing line")


def test_boilerplate_goes_beside_many_copies(spark):
    rows = [(i, "shared closing line\n" + " ".join(f"w{i}x{n}" for n in range(60)), "h") for i in range(40)]
    rows += [(100 + i, "shared closing line\n" + " ".join(f"copied{n}" for n in range(60)), "h") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in quality_rules.without_low_quality(docs).collect()}
    assert kept == {i: text.split("\n")[1] for i, text, _ in rows}


def test_blocks_of_boilerplate_go_and_depleted_documents_too(spark):
    rows = []
    for n, (shared, own) in enumerate([(8, 4), (4, 1), (10, 2)]):
        block = [f"line {k} of block {n} " + "that all pages of a host have at their end " * 3 for k in range(shared)]
        rows += [(1000 * n + i, "\n".join([*(f"own {k} of {n} on {i}" for k in range(own)), *block]), f"h{n}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = quality_rules.quality_verdicts(docs).select("doc_id", "kept", F.size("removed_lines").alias("removed")).collect()
    assert {tuple(r) for r in got} == {(i, False, (8, 4, 10)[i // 1000]) for i, _, _ in rows}
    sites = docs.withColumn("source", F.concat(F.lit("site"), F.col("doc_id") % 30))
    assert {r["removed"] for r in line_spread.without_spread_lines(sites).where("row.doc_id < 1000").collect()} == {8}


def test_licences(spark, sf01, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    got = licence_scan.scan_licences(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r["doc_id"] is None:
            continue
        low = re.sub("[A-Z]", lambda m: m.group().lower(), texts[r["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = {label: [i for i in range(len(words)) if words[i:i + len(p.split())] == p.split()] for p, label in licence_scan.PHRASES.items()}
        flat = [i for each in places.values() for i in each]
        named = sorted(label for label, each in places.items() if each)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(flat), min(flat, default=None), max(flat, default=None))
        assert r["base_labels"] == ",".join(named) and set(named) <= set(r["labels"].split(",")) | {""} and 0 <= r["score"] <= 1
    quoted = next(r for r in got if r["doc_id"] == 12)
    assert (quoted["base_labels"], quoted["labels"]) == ("", "mit")
    assert licence_scan.scan_licences(no_docs).count() == 0


def test_licences_quoted_side_by_side(spark):
    notices = " ".join(text for _, _, text in licence_scan.TEMPLATES)
    docs = spark.createDataFrame([(1, notices), (2, f"plain words before {notices} and after")], "doc_id long, text string")
    index = licence_scan.TemplateIndex(licence_scan.document_frequency(docs))
    assert set(index.scan(licence_scan.words_of(notices))) == {"gpl", "apache", "mit", "cc-by", "bsd", "mpl"}
    assert {r["labels"] for r in licence_scan.scan_licences(docs).collect()} == {"apache,bsd,cc-by,gpl,mit,mpl"}
