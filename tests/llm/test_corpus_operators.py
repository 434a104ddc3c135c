"""Operators over whole corpora, against brute force and exact round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from capturelake.llm import line_spread, packing, piece_sampling, sharding, simhash_groups, toxicity, vector_search
from capturelake.operators.graph import connected_components

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, close):
    label = {n: n for n in nodes}
    def root(n):
        while label[n] != n:
            n = label[n]
        return n
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if close(a, b):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {n: root(n) for n in nodes}


def test_near_duplicate_groups(spark, sf001, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text"))
    rows = docs.collect()
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows if r["doc_id"] is not None}
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = simhash_groups.near_duplicate_groups(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r["doc_id"] is not None:
            assert r["fingerprint"] & (1 << 64) - 1 == prints[r["doc_id"]] and r["component_id"] == want[r["doc_id"]]
    kept = simhash_groups.without_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(want.values()))
    assert simhash_groups.without_near_duplicates(no_docs).count() == 0


def test_dense_groups_and_chains_of_fingerprints(spark):
    rng = np.random.default_rng(5)
    center = rng.integers(0, 1 << 63, dtype=np.uint64)
    dense = {int(center ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 63, 4).astype(np.uint64))) for _ in range(300)}
    spread = {int(x) for x in rng.integers(0, 1 << 63, 300, dtype=np.uint64)}
    values = sorted(dense | spread)
    want = components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    links = simhash_groups.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {v: v for v in values} | {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert got == want


def test_lines_shared_by_sites_go(spark, odd_docs, no_docs):
    rows = [(i, f"Shared notice of many sites\nown text number {i} of this page", f"site{i}") for i in range(9)]
    rows += [(20 + i, "a copied page of text\nwith a second line of text", f"site{i}") for i in range(9)] + [(40, None, None), (41, "", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["removed"]) for r in line_spread.without_spread_lines(docs).select("row.*", "removed").collect()}
    assert got == {r[0]: ((r[1].split("\n")[1], 1) if r[0] < 9 else (r[1], 0)) for r in rows}
    assert line_spread.without_spread_lines(odd_docs).count() == odd_docs.count()
    assert line_spread.without_spread_lines(no_docs).count() == 0


def test_short_lines_go_by_their_spread_alone(spark):
    rng = np.random.default_rng(7)
    # Lines of one or two characters on few to many sites, one of them in most documents.
    rows = [(i, "\n".join([f"own line {i}", *(f"{x}" for x in range(60) if x == 7 or rng.random() < x / 300), " "]), f"s{rng.integers(12)}") for i in range(120)]
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    wide = {line for line, at in sites.items() if line and len(at) >= line_spread.MIN_SITES}
    assert 0 < len(wide) < 60
    got = line_spread.without_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("row.*").collect()
    assert {r["doc_id"]: r["text"] for r in got} == {i: "\n".join(x for x in text.split("\n") if x.strip() not in wide) for i, text, _ in rows}


def test_shared_lines_go_beside_many_copies(spark):
    rows = [(i, f"Shared notice of many sites\nown text number {i} of this page", f"site{i % 20}") for i in range(40)]
    rows += [(100 + i, "Shared notice of many sites\na copied page of text", f"site{i % 20}") for i in range(90)]
    # A page that nine sites copied under their own headers.
    rows += [(200 + i, f"header line of site {i % 9}\n" + ("an article\nthat sites copy" if i < 9 else f"own page number {i} here"), f"site{i % 9}")
             for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in line_spread.without_spread_lines(docs).select("row.*").collect()}
    assert got == {i: text.removeprefix("Shared notice of many sites\n") for i, text, _ in rows}


def test_shards_are_even_and_gapless(spark, sf01, odd_docs, no_docs):
    def assign(docs, shards):
        rows = docs.select("doc_id", sharding.record_size().alias("size"), sharding.order_key().alias("order_key"))
        return sharding.assign_shards(rows, shards).collect()

    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got, sizes, slots = assign(docs, 8), defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    fair, largest = sum(sizes.values()) / 8, max(r["size"] for r in got)
    assert len(got) == docs.count() and len(sizes) == 8 and all(abs(s - fair) <= largest for s in sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(assign(odd_docs, 4)) == odd_docs.count() and assign(no_docs, 4) == []


@needs_tokenizers
def test_packed_sequences_hold_every_token(spark, sf001, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(
        odd_docs.selectExpr("doc_id + 1000000 doc_id", "text"))
    got = packing.pack(packing.tokenized_pieces(docs, path)).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]][r["piece"]] = r
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts.items():
        if doc_id is not None:
            ids, at = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
            for n in range(len(pieces[doc_id])):
                r = pieces[doc_id][n]
                assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
                assert r["length"] == 2048 or n == 0
                at += r["length"]
            assert at == len(ids) and len(pieces[doc_id]) == -(-len(ids) // 2048)
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == list(np.cumsum([0, *[n for _, n in parts]])[:-1]) and sum(n for _, n in parts) <= 2048
    total = sum(r["length"] for r in got)
    assert len(sequences) <= 1.1 * total / 2048 + 1
    assert packing.pack(packing.tokenized_pieces(no_docs, path)).count() == 0


@needs_tokenizers
def test_segmentations_are_distinct_and_decode(spark, sf001, odd_docs, no_docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").distinct().unionByName(
        spark.read.parquet(f"{sf001}/documents.parquet").selectExpr("doc_id + 1000 doc_id", "text"))
    samples = piece_sampling.sampled_segmentations(docs, path, 3)
    texts, seen = {r["doc_id"]: r["text"] or "" for r in docs.collect()}, defaultdict(list)
    for r in piece_sampling.decoded(samples, path).collect():
        assert r["text"] == texts[r["doc_id"]] and r["log_inclusion"] <= 0
        seen[r["doc_id"]].append(tuple(r["ids"]))
    assert set(seen) == set(texts) and all(len(set(s)) == len(s) for s in seen.values())
    again = piece_sampling.sampled_segmentations(docs.repartition(3), path, 3)
    assert samples.select("doc_id", "sample", "ids").exceptAll(again.select("doc_id", "sample", "ids")).count() == 0
    assert piece_sampling.sampled_segmentations(no_docs, path).count() == 0


@needs_tokenizers
def test_first_sample_follows_the_lattice(spark):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    rows = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("the").alias("text"))
    got = piece_sampling.sampled_segmentations(rows, path, 1).groupBy("ids").agg(F.count("*").alias("n"), F.first("log_prob").alias("p")).collect()
    assert len(got) > 1 and all(abs(r["n"] / 4000 - np.exp(r["p"])) < 0.04 for r in got)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)] + [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {r["vec_id"]: r["terms"] for r in vector_search.whole_vectors(frame).collect()}
    assert set(whole) == set(range(300)) and whole[7] == [int(np.floor(256 * float(np.float32(x)))) for x in vectors[7][1]]
    rows = vector_search.whole_vectors(frame).withColumn("row", F.col("vec_id"))
    got = defaultdict(list)
    for r in vector_search.top_vectors(rows.where("vec_id % 50 = 0"), rows).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    for q in range(0, 300, 50):
        assert got[q] == sorted((-int(np.dot(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
    assert vector_search.top_vectors(rows.limit(0), rows).count() == 0


def test_repeated_vectors_are_partners(spark, tmp_path):
    rows = [(50, [1.0, 2.0])] * 2 + [(1, [0.5, 0.5]), (None, [3.0, 3.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in vector_search.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect()]
    each = [(50, 1, None, 9 * 65536), (50, 2, 50, 5 * 65536), (50, 3, 1, 3 * 32768)]
    assert sorted(got, key=lambda r: r[1]) == [r for r in each for _ in range(2)]


def test_toxic_words_with_unseen_endings(spark, odd_docs, no_docs):
    # Invented insult "grubnak" with changing endings and inserted characters.
    ends = ["", "s", "ish", "er", "ling", "ed"]
    rows = [(i, f"this is plain text number {i} and more" + (f" you gru{'-' if i % 10 == 5 else ''}bnak{ends[i % 6]}" if i % 5 == 0 else ""))
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).where("held_out").collect()
    assert got and all(r["predicted"] == int(r["doc_id"] % 5 == 0) for r in got)
    assert toxicity.toxicity_scores(odd_docs, labels.limit(0)).where("score between 0 and 0.5").count() == odd_docs.count()
    assert toxicity.toxicity_scores(no_docs, labels).count() == 0


def test_toxic_words_with_a_character_in_every_gap():
    words = ["idiot", "moron", "worthles"]
    hidden = {"i.d.i.o.t": 0, "ixdxixoxt": 0, "i--d--i--o--t": 0, "m-o-ron": 1, "m0ron-m-o-r-o-n": 1, "w-o-r-t-h-l-e-s-s": 2,
              "wqoqrqtqhqlqeqs": 2, "wor--thless": 2, "worthl3ss": 2}
    found = toxicity.Landmarks(words).suspicious({*hidden, "editor", "wealth", "tomorrow", "other"})
    assert set(found) == set(hidden) and all(found[w][n] > 0 for w, n in hidden.items())


def test_bound_of_the_kernel_keeps_every_match():
    rng = np.random.default_rng(2)
    words = ["^" + "".join(rng.choice(list("idotx-"), rng.integers(4, 20))) for _ in range(3000)]
    letters = toxicity.letters_of(words)
    counts = {c: (letters == ord(c)).sum(axis=1) for c in "^idot"}
    assert (toxicity.most_possible(counts, "^idiot") >= 0.999 * toxicity.subsequence_kernel(letters, "^idiot")).all()
