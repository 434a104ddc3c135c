"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Two fingerprints that differ in at most ``d`` bits agree on three of ``d + 3`` blocks of bits, so
fingerprints meet in buckets that share three blocks. In a bucket, the Hamming distances to many
reference fingerprints are computed once per fingerprint; by the triangle inequality a pair whose
distances to any reference differ by more than ``d`` cannot be close, and the survivors are checked
bit by bit. Only links that connect a bucket's members are kept, never all pairs. Equal fingerprints
count once, and components of the links give the groups.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import keyed, read_table, row_key, saved
from capturelake.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
PIVOTS = 12
HASH_SEED = 42


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as a signed integer; texts without words give 0."""
    import numpy as np
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(b" ".join(run), HASH_SEED) for run in runs])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``key`` (row identity) and ``fingerprint`` of every document; null texts count as empty."""
    def hashed(batches):
        import pyarrow as pa

        for batch in batches:
            prints = [fingerprint_of(t, shingle_words) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             names=["doc_id", "key", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text").mapInArrow(
        hashed, "doc_id long, key string, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of three out of ``max_bits + 3`` blocks of the 64 bits."""
    blocks = max_bits + 3
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [_signed(x | y | z) for x, y, z in combinations(masks, 3)]


def pivot_fingerprints(count: int = PIVOTS):
    import numpy as np

    return np.random.default_rng(HASH_SEED).integers(0, 1 << 64, count, dtype=np.uint64)


def bucket_links(prints, pivots, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect those members of a bucket that a chain of close fingerprints joins."""
    import numpy as np

    table = np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)
    waiting, frontier, links = np.arange(1, len(prints)), [0], []
    while len(waiting):
        if not frontier:
            frontier, waiting = [int(waiting[0])], waiting[1:]
            continue
        i = frontier.pop()
        possible = (np.abs(table[waiting] - table[i]) <= max_bits).all(axis=1)
        possible[possible] = np.bitwise_count(prints[waiting[possible]] ^ prints[i]) <= max_bits
        near = waiting[possible].tolist()
        links += [(i, j) for j in near]
        frontier += near
        waiting = waiting[~possible]
    return links


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints (column ``fingerprint``).

    Two fingerprints within ``max_bits`` are joined by a chain of such links, directly or not.
    """
    masks = block_masks(max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    buckets = prints.select("fingerprint", F.explode(keys).alias("bucket")).repartition("bucket") \
        .sortWithinPartitions("bucket", "fingerprint")

    def linked(batches):
        import numpy as np
        import pyarrow as pa

        pivots = pivot_fingerprints()
        held_keys, held = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(keys, values):
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            out = []
            for a, n in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
                members = values[a:a + n]
                out += [(members[i], members[j]) for i, j in bucket_links(members.view(np.uint64), pivots, max_bits)]
            pairs = np.array(out, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

        for batch in batches:
            held_keys = np.r_[held_keys, batch.column(1).to_numpy(zero_copy_only=False)]
            held = np.r_[held, batch.column(0).to_numpy(zero_copy_only=False)]
            last = np.searchsorted(held_keys, held_keys[-1]) if len(held_keys) else 0
            if last:  # the last bucket may go on in the next batch
                yield links(held_keys[:last], held[:last])
                held_keys, held = held_keys[last:], held[last:]
        if len(held_keys):
            yield links(held_keys, held)

    return buckets.mapInArrow(linked, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, key, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest id that chains of fingerprints within ``max_bits`` reach, the
    document's own included; null ids are passed over, so it is null only where all ids are null.
    Texts without words have fingerprint 0 and link like any others. No documents give no rows.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    parts = connected_components(docs.sparkSession, close_links(distinct, max_bits))
    grouped = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = saved(grouped.join(least, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with one row of each near-duplicate group: that with the smallest id.

    Of groups whose ids are all null, and of rows that share the smallest id, the one with the
    smallest row key stays; of wholly equal rows one stays.
    """
    groups = near_duplicate_groups(docs, max_bits, shingle_words)
    first = groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("apart")) \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    keep = first.select(F.col("first.key").alias("key"))
    kept = keyed(docs).join(keep, "key", "left_semi")
    return kept.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of ``documents``."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
