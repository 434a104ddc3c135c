"""Periodic runs, shingle groups and tokenizer links against plain versions."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from capturelake.llm import jaccard_join, periodic_runs, tokenizer_links

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizers")


def plain_runs(words, min_words):
    """All runs by trying every period; a stretch counts with its smallest period."""
    number = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], int)
    found = {}
    for period in range(1, len(ids) // 3 + 1):
        same = np.diff(np.r_[False, ids[period:] == ids[:-period], False].astype(int))
        for start, stop in zip(np.flatnonzero(same == 1).tolist(), np.flatnonzero(same == -1).tolist()):
            if stop + period - start >= max(min_words, 3 * period):
                found.setdefault((start, stop + period - start), period)
    return sorted(((*stretch, period) for stretch, period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    rng = random.Random(3)
    for _ in range(400):
        min_words, letters, words = rng.choice([24, 7, 3, 1]), rng.choice([1, 2, 3]), []
        for _ in range(rng.randint(1, 6)):
            unit = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
            words += (unit * rng.randint(1, 8))[:rng.randint(1, 200)]
        got = periodic_runs.maximal_runs(np.array([*words, 99]), min_words)
        assert list(zip(*(c.tolist() for c in got))) == plain_runs(words, min_words)


def test_runs_of_documents(spark, odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in odd_docs.collect() if r["doc_id"] is not None}
    got = periodic_runs.repeated_runs(odd_docs).collect()
    assert len(got) == odd_docs.count() and periodic_runs.repeated_runs(no_docs).count() == 0
    for r in got:
        words = (rows[r["doc_id"]]["text"] or "").encode().split() if r["doc_id"] is not None else None
        if words is not None and len(words) < 5000:
            runs = plain_runs(words, 24)
            dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words)
            assert r["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    best = periodic_runs.run_summaries(spark.createDataFrame([(1, "x " + "a b " * 12 + "y " + "c " * 24), (2, None)], "doc_id long, text string"))
    first, none = best.orderBy("doc_id").collect()
    assert first[1:6] == (2, 26, 24, 1, 24000) and none[1:6] == (0, None, None, None, None)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def plain_groups(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if j < i and common and 100 * common >= 90 * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_shingle_groups_equal_plain_search(spark, odd_docs, no_docs):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {i: r["text"] for i, r in enumerate(odd_docs.collect())}
    for size in (1, 3, 11, 12, 21, 31, 32, 80, 200):  # Copies with some words changed, added or cut off.
        base = [rng.choice(vocabulary) for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy[rng.choice([0, 0, 1]):] + ["end"] * rng.choice([0, 0, 1]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs).collect()}
    assert got == plain_groups(texts)
    assert jaccard_join.similar_documents(odd_docs).count() == odd_docs.count()
    assert jaccard_join.similar_documents(no_docs).count() == 0


def plain_links(vocab, text):
    """Ids, groups and links of a text by comparing byte ranges."""
    a, b = (vocab.encoder.encode_ordinary(" " + text), vocab.pieces.encode(text)) if text else ([], [])
    if not b"".join(vocab.a[i] for i in a) == b"".join(vocab.b[i] for i in b) == (" " + text if text else "").encode():
        return [], [], "", []
    a_ends, b_ends = (np.cumsum([0, *[len(side[i]) for i in ids]]).tolist() for side, ids in ((vocab.a, a), (vocab.b, b)))
    groups, links = [], []
    shared = sorted(set(a_ends) & set(b_ends))
    for low, high in zip(shared, shared[1:]):
        inside = [[(i, s, e) for i, s, e in zip(ids, ends, ends[1:]) if low <= s < high] for ids, ends in ((a, a_ends), (b, b_ends))]
        groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in inside))
        links += [(i, j) for i, s, e in inside[0] for j, t, f in inside[1] if s < f and t < e]
    return a, b, ";".join(groups), links


@needs_tokenizers
def test_tokenizer_links_equal_plain_alignment(spark, odd_docs, no_docs):
    vocab = tokenizer_links.Vocabularies(os.environ["TOKENIZER_DIR"])
    extra = ["  two  spaces ", "line \n next\t \n", "x▁y z", "ﬁne café \U0001f600 <s> <|endoftext|>", "tail ", "a b a b a b a b a"]
    texts = dict(enumerate([r["text"] for r in odd_docs.collect()] + extra))
    want = {i: plain_links(vocab, t) for i, t in texts.items()}
    count = Counter(x for w in want.values() for x in w[3])
    most = {b: max(n for (_, other), n in count.items() if other == b) for b in {b for _, b in count}}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = tokenizer_links.aligned_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        a, b, groups, links = want[r["doc_id"]]
        assert tuple(r)[1:] == (len(a), len(b), groups.count("|"), len(links), sum(count[x] == most[x[1]] for x in links),
                                sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
    assert tokenizer_links.aligned_documents(no_docs).count() == 0
