"""How two tokenizers cut the same text: aligned tokens and corpus-wide counts of their pairs.

A byte-level vocabulary (A) and a piece vocabulary (B) encode each text. Where tokens of both end on
the same byte, the text falls into groups of matching tokens; an A and a B token that share a byte are
a link. The corpus is indexed by pairs of ids: per pair and chunk of documents there is a compressed
bitmap of the documents that hold the pair, and bit planes of how much more than once they do. A
bitmap is a list of 16-bit places where few documents hold the pair, else plain bits. OR-merged and
counted they give documents and links of a pair; the postings then carry the pair's count back to
their documents, one bounded chunk at a time.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table
from capturelake.session import work_dir

#: Split pattern of the byte-level rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: A pair is ``A id * PAIR_BASE + B id``.
PAIR_BASE = 1 << 20
#: Where texts are cut: after a character that is no white space, before a space that is not the last character.
CUT = re.compile(r"(?<=\S)(?= [\s\S])")
SPACES = re.compile(r"\s ")
#: Stretches in a chunk of documents, which takes one more document in any case, and characters of
#: stretches to remember between chunks. They bound memory and change no result.
CHUNK_STRETCHES, KNOWN_CHARS = 1_000_000, 30_000_000
DOCUMENT_FIELDS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
POSTING_FIELDS = "pair long, plane int, held long, dense boolean, bits binary"


class Vocabularies:
    """Both tokenizers, and how they cut the stretches of text seen so far.

    Neither tokenizer joins a word and the space after it in one token, so texts are cut there and every
    stretch is encoded and aligned once. Stretch ``i`` has the links ``pairs[starts[i]:starts[i + 1]]``.
    """

    def __init__(self, folder: str):
        import numpy as np
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a = [token for token, _ in sorted(ranks.items(), key=lambda entry: entry[1])]
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        self.b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search(rb"[^ ] ", piece) for piece in self.b):
            raise ValueError("a piece joins the end of a word with a space")
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in side], np.int64) for side in (self.a, self.b))
        # Decimal ids with the sign that follows them, inside a side of a group and at its end.
        self.labels = [f"{i}{sign}" for side, end in ((self.a, "|"), (self.b, ";")) for i in range(len(side)) for sign in (",", end)]
        self.forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("\u2581", " ").encode()

    def forget(self) -> None:
        self.known, self.texts, self.chars = defaultdict(), [], 0
        self.known.default_factory = self.known.__len__
        self.counts, self.pairs, self.starts = array("q"), array("q"), array("q", [0])

    def stretches(self, text: str) -> list[int]:
        """Numbers of the stretches of a text; :meth:`learn` looks at the new ones."""
        self.chars += len(text)
        spaced = text[0] == " " or text[-1] == " " or SPACES.search(text)
        parts = [s[1:] for s in CUT.split(" " + text)] if spaced else text.split(" ")
        known = self.known
        return [known[p] for p in parts]

    def learn(self) -> None:
        """Encodes and aligns all new stretches; one that a tokenizer does not spell byte by byte has no tokens."""
        new = islice(self.known, len(self.texts), None)
        while block := list(islice(new, 20_000)):
            a = [self.encoder.encode_ordinary(" " + part) for part in block]
            b = self.pieces.encode(block, num_threads=1)
            spelled = [(b"".join([self.a[i] for i in x]), b"".join([self.b[i] for i in y])) for x, y in zip(a, b)]
            for i, (part, (x, y)) in enumerate(zip(block, spelled)):
                if not x == y == b" " + part.encode():
                    a[i], b[i] = [], []
            counts, texts, pairs = align(a, b, self)
            self.counts.frombytes(counts.tobytes())
            self.texts += texts
            self.pairs.frombytes(pairs.tobytes())
            self.starts.frombytes((self.starts[-1] + counts[:, 3].cumsum()).tobytes())


@lru_cache(maxsize=2)
def vocabularies(folder: str) -> Vocabularies:
    return Vocabularies(folder)


def align(a: list[list[int]], b: list[list[int]], vocab: Vocabularies):
    """Per stretch its numbers of A tokens, B tokens, groups and links, and its groups as text; and all linked pairs in order."""
    import numpy as np

    sizes = np.array([(len(x), len(y)) for x, y in zip(a, b)], np.int64)
    ids = [np.fromiter(chain.from_iterable(side), np.int64, n) for side, n in zip((a, b), sizes.sum(axis=0))]
    if not len(ids[0]):
        return np.zeros((len(a), 4), np.int64), [""] * len(a), ids[0]
    ends = [np.cumsum(lengths[i]) for lengths, i in zip((vocab.a_lengths, vocab.b_lengths), ids)]
    shared = [other[np.searchsorted(other, own)] == own for own, other in (ends, ends[::-1])]
    groups = [np.cumsum(s) - s for s in shared]
    held = [np.bincount(g) for g in groups]
    stretch = np.repeat(np.arange(len(a)), sizes[:, 0])
    # Every piece of text between neighbouring ends lies in one token of each side: one link.
    cuts = np.union1d(*ends)
    at_a, at_b = (np.searchsorted(e, cuts) for e in ends)
    # Tokens in the order of the text form: the A side of a group, then its B side.
    labels = np.empty(sizes.sum(), np.int64)
    labels[np.arange(len(ids[0])) + (np.cumsum(held[1]) - held[1])[groups[0]]] = 2 * ids[0] + shared[0]
    labels[np.arange(len(ids[1])) + np.cumsum(held[0])[groups[1]]] = 2 * (len(vocab.a) + ids[1]) + shared[1]
    words, stops = [vocab.labels[i] for i in labels.tolist()], np.cumsum(sizes.sum(axis=1)).tolist()
    texts = ["".join(words[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]
    found = [np.bincount(x, minlength=len(a)) for x in (stretch[shared[0]], stretch[at_a])]
    return np.column_stack([sizes, *found]), texts, ids[0][at_a] * PAIR_BASE + ids[1][at_b]


def pair_postings(pairs, places, documents: int):
    """Postings of a chunk as arrays ``pair, plane, held, dense`` and a list of bitmaps.

    ``places`` are document numbers below ``documents`` (65,536 at most). Plane 0 holds the documents
    with the pair, plane ``j`` those whose number of further links has bit ``j - 1`` set.
    """
    import numpy as np

    keys, times = np.unique(pairs << 16 | places, return_counts=True)
    planes = [keys] + [keys[(times - 1 >> bit & 1).astype(bool)] for bit in range(int(times.max() - 1).bit_length())]
    out = []
    for plane, members in enumerate(planes):
        if not len(members):
            continue
        starts = np.flatnonzero(np.r_[True, members[1:] >> 16 != members[:-1] >> 16])
        held = np.diff(np.r_[starts, len(members)])
        out.append((members[starts] >> 16, np.full(len(starts), plane, np.int32), held, (members & 0xFFFF).astype("<u2")))
    pair, plane, held, flat = (np.concatenate(c) for c in zip(*out))
    dense = 16 * held > documents
    stops = np.cumsum(held)
    raw = flat.tobytes()
    bits = [raw[2 * (stop - n):2 * stop] for stop, n in zip(stops.tolist(), held.tolist())]
    for i in np.flatnonzero(dense).tolist():
        flags = np.zeros(documents, np.uint8)
        flags[flat[stops[i] - held[i]:stops[i]]] = 1
        bits[i] = np.packbits(flags).tobytes()
    return pair, plane, held, dense, bits


def indexed(docs: DataFrame, tokenizers: str, keep_groups: bool = False) -> DataFrame:
    """One row per document (``pair`` null) and per posting of its chunk (``doc_id`` and counts null).

    ``chunk`` and ``place`` tell documents apart, whatever their ids. Texts that are null, empty or not
    spelled byte by byte by both tokenizers have no tokens. ``groups`` is the SHA-256 of the groups in
    text form or, if asked for, that text; it is empty without tokens. Other columns are ignored.
    """
    def index(batches):
        import numpy as np
        import pyarrow as pa

        schema = pa.schema([("chunk", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *[(c, pa.int64()) for c in
                            ("n_a", "n_b", "n_groups", "n_links")], ("groups", pa.string()), ("pair", pa.int64()),
                            ("plane", pa.int32()), ("held", pa.int64()), ("dense", pa.bool_()), ("bits", pa.binary())])
        vocab, number, held = vocabularies(tokenizers), 0, []  # held: (doc_id, stretches) of the chunk

        def chunk_rows(chunk, held):
            def rows(n, **columns):
                return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else
                                                   pa.nulls(n, f.type) for f in schema], schema=schema)

            vocab.learn()
            known = np.frombuffer(vocab.counts, np.int64).reshape(-1, 4)
            spelled = known[:, 0] > 0
            held = [(d, s if spelled[s].all() else ()) for d, s in held]
            sizes = np.array([len(s) for _, s in held])
            stretches = np.fromiter(chain.from_iterable(s for _, s in held), np.int64, sizes.sum())
            places = np.repeat(np.arange(len(held)), sizes)
            counts = np.zeros((len(held), 4), np.int64)
            if len(stretches):
                np.add.at(counts, places, known[stretches])
                starts = np.frombuffer(vocab.starts, np.int64)
                many = np.diff(starts)[stretches]
                at = np.repeat(starts[stretches] - np.cumsum(many) + many, many) + np.arange(many.sum())
                pairs = np.frombuffer(vocab.pairs, np.int64)[at]
                postings = pair_postings(pairs, np.repeat(places, many), len(held))
                for i in range(0, len(postings[0]), 100_000):
                    part = [c[i:i + 100_000] for c in postings]
                    yield rows(len(part[0]), chunk=np.full(len(part[0]), chunk), **dict(zip(schema.names[8:], part)))
            for i in range(0, len(held), 1000):
                part = held[i:i + 1000]
                texts = [";".join([vocab.texts[x] for x in s]) for _, s in part]
                yield rows(len(part), chunk=np.full(len(part), chunk), place=np.arange(i, i + len(part)),
                           doc_id=[d for d, _ in part], **dict(zip(schema.names[3:7], counts[i:i + 1000].T)),
                           groups=texts if keep_groups else [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts])

        chunk = words = 0
        for batch in batches:
            ids, texts, parts = batch.columns
            for doc_id, text, part in zip(ids.to_pylist(), texts, parts):
                chunk = (part.as_py() << 32) + number
                text = text.as_py()
                held.append((doc_id, np.array(vocab.stretches(text) if text else [], np.int32)))
                words += len(held[-1][1])
                if words >= CHUNK_STRETCHES or len(held) == 1 << 16:
                    yield from chunk_rows(chunk, held)
                    number, words, held = number + 1, 0, []
                    if vocab.chars > KNOWN_CHARS:
                        vocab.forget()
        if held:
            yield from chunk_rows(chunk, held)
        vocab.forget()

    return docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id()).mapInArrow(
        index, f"chunk long, place int, {DOCUMENT_FIELDS}, {POSTING_FIELDS}")


def pair_counts(postings: DataFrame) -> DataFrame:
    """``pair, documents, links`` over the corpus and whether no pair of the same B id has more links (``best``)."""
    times = F.when(F.col("plane") == 0, F.lit(1)).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = postings.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("held"))).alias("documents"),
                                          F.sum(F.col("held") * times).alias("links"))
    b_id = F.col("pair") % PAIR_BASE
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("links").alias("most"))
    return counts.withColumn("b_id", b_id).join(most, "b_id").select(
        "pair", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def returned_scores(postings: DataFrame) -> DataFrame:
    """``chunk, place, n_best, count_sum`` of documents, from postings that carry ``links`` and ``best`` of their pair."""
    def add_up(batches):
        import numpy as np
        import pyarrow as pa

        chunk, sums = None, np.zeros((2, 1 << 16), np.int64)

        def scores():
            places = np.flatnonzero(sums[1])
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), chunk)), pa.array(places, pa.int32()),
                                               *[pa.array(s[places]) for s in sums]], names=["chunk", "place", "n_best", "count_sum"])

        for batch in batches:
            chunks, planes, held, dense, links, best = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2, 3, 5, 6))
            bits = batch.column(4).to_pylist()
            for start in np.flatnonzero(np.r_[True, chunks[1:] != chunks[:-1]]).tolist() if len(chunks) else []:
                if chunks[start] != chunk:
                    if chunk is not None:
                        yield scores()
                    chunk, sums[:] = chunks[start], 0
                stop = start + int(np.searchsorted(chunks[start:], chunk, "right"))
                places = [np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))).astype("<u2").tobytes() if d else b
                          for b, d in zip(bits[start:stop], dense[start:stop].tolist())]
                places = np.frombuffer(b"".join(places), "<u2")
                times = np.left_shift(1, np.maximum(planes[start:stop].astype(np.int64) - 1, 0))
                np.add.at(sums[0], places, np.repeat(times * best[start:stop], held[start:stop]))
                np.add.at(sums[1], places, np.repeat(times * links[start:stop], held[start:stop]))
        if chunk is not None:
            yield scores()

    return (postings.select("chunk", "plane", "held", "dense", "bits", "links", "best").repartition("chunk")
            .sortWithinPartitions("chunk").mapInArrow(add_up, "chunk long, place int, n_best long, count_sum long"))


def aligned_documents(docs: DataFrame, tokenizers: str | None = None, keep_groups: bool = False) -> DataFrame:
    """Token counts, groups, links and link scores of every document.

    ``n_best`` counts a document's links whose pair no other pair of the same B id exceeds in the corpus;
    ``count_sum`` adds up the corpus-wide counts of its links. Documents without tokens have zeros; rows
    with equal ids are scored apart, and no documents give no rows. ``tokenizers`` defaults to the folder
    that ``TOKENIZER_DIR`` names. The index is written to the session's shared working folder.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "token-pairs")
    indexed(docs, tokenizers or os.environ["TOKENIZER_DIR"], keep_groups).write.parquet(path)
    index = spark.read.parquet(path)
    postings = index.where("pair is not null").select("chunk", "pair", "plane", "held", "dense", "bits")
    scored = returned_scores(postings.join(pair_counts(postings), "pair"))
    found = index.where("pair is null").select("chunk", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups")
    return found.join(scored, ["chunk", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")], "groups")


def tokenizer_links_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of both tokenizers over every text of ``documents``, groups as their SHA-256."""
    return aligned_documents(read_table(spark, tables_dir, "documents")).withColumnRenamed("groups", "groups_sha256")
