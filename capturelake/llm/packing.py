"""Packing tokenised documents into training sequences by bulk-synchronous best fit.

Documents become token ids plus a closing id; only documents longer than a sequence are cut. Since
lengths are whole numbers up to the sequence length, documents and gaps in range order are runs of
equal lengths, at most as many as a sequence has tokens. Each superstep takes the longest waiting
run, sweeps to its successor among the gaps (the smallest gap that holds it), matches the two runs
member by member in order of rank, updates the gaps, and repeats until nothing waits. The runs are
of bounded size whatever the corpus, so the sweep needs no data; the pieces themselves are ranked
and placed by distributed windows and one join. A length that very many pieces share is ranked in
slices, so no task gathers it.
"""

from __future__ import annotations

import bisect
import json
import os
import zlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, saved

SEQUENCE_TOKENS = 2048
CLOSING_ID = 0
#: How byte-level vocabularies split text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str):
    """Encoder for a byte-level BPE ``tokenizer.json``; a special string in a text becomes its single id."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    symbol = _byte_of_symbol()
    ranks = {bytes(symbol[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                     keep_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A null text counts as empty and gives one piece with the closing id alone. Of a document longer
    than ``capacity`` every piece but the first is full. Other columns of ``docs`` are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            out = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids)}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), CLOSING_ID], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    row = (doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), part.astype("int32"))
                    for column, value in zip(out.values(), row):
                        column.append(value)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Matches of length runs with runs of sequences: ``(length, first rank, end rank, first sequence, offset)``.

    The pieces of ``length`` with ranks from the first to before the end lie in consecutive
    sequences, one in each, at ``offset``. ``counts`` has the number of pieces of each length.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), in order
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, waiting = 0, counts[length]
        while waiting:
            at = bisect.bisect_left(gaps, (length, -1, -1))
            if at == len(gaps):
                new = -(-waiting // (capacity // length))
                gaps.append((capacity, opened, new))
                opened += new
            gap, first, size = gaps.pop(at)
            taken = min(waiting, size)
            placed.append((length, rank, rank + taken, first, capacity - gap))
            if taken < size:
                bisect.insort(gaps, (gap, first + taken, size - taken))
            if gap > length:
                bisect.insort(gaps, (gap - length, first, taken))
            rank, waiting = rank + taken, waiting - taken
    return placed


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece``, ``ids_crc32`` and ``length``.

    Lengths lie between 1 and ``capacity``. Sequences fill from 0 without gaps between pieces;
    equal rows get places of their own, and no pieces give no rows.
    """
    spark = pieces.sparkSession
    pieces = saved(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slice_rows = min(100_000, max(100, sum(counts.values()) // 1000))
    slices = F.create_map(*[F.lit(x) for n in counts for x in (n, -(-counts[n] // slice_rows))]) if counts else F.lit(None)
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), slices[F.col("length")])
                               if counts else F.lit(0).cast("long"))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("length", "_slice").agg(F.count("*").alias("_n")).select(
        "length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_slice = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (sliced.withColumn("_rank", F.row_number().over(in_slice) - 1).join(starts, ["length", "_slice"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    runs = spark.createDataFrame(best_fit_runs(counts, capacity),
                                 "length long, _from long, _to long, _first long, offset long")
    # The runs are bounded by the sequence length, not by the number of documents.
    return (ranked.join(F.broadcast(runs), "length").where("_rank >= _from and _rank < _to")
            .withColumn("sequence_id", F.col("_first") + F.col("_rank") - F.col("_from"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into sequences of at most 2048 tokens, one row per piece."""
    return pack_corpus(read_table(spark, tables_dir, "documents"))


def pack_corpus(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenises and packs documents; the tokenizer defaults to the one in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(docs, path)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
