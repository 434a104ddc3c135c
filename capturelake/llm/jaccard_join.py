"""Documents whose sets of word shingles have a Jaccard similarity of 0.9 or more, and their groups.

Light (small) sets enumerate their subsets of every size that an intersection can have, so two similar
light sets share a subset. Heavy sets post their rarest shingles in inverted lists, so many that two
similar sets share one; light sets that can pair with a heavy one do so too. The boundary between them
is the size at which the rows to enumerate and the list entries to scan cost least together. Rarity
comes from hashed counters of fixed size; it orders shingles alike everywhere and decides only the
cost, never the result.

Equal sets count once. The sets of a list are compared with one of them, exactly, and those found
similar form groups; pairs are then compared only across groups, until no list holds a pair that is
neither compared nor grouped. A list of very many copies thus costs its length, not its square. Long
lists are compared in parts. Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, row_key, saved
from capturelake.operators.graph import connected_components
from capturelake.operators.small import broadcast_if_small
from capturelake.session import work_dir

SHINGLE_WORDS = 3
PERCENT = 90
#: Hashed counters of shingles, kept in slices.
COUNTERS, SLICE = 1 << 20, 1 << 14
#: Light sets are never larger than this; from here on there are too many subsets.
LARGEST_LIGHT = 29
#: Words whose hashes a task remembers, and members of a list that are compared in one part.
KNOWN_WORDS, PART_SETS = 500_000, 1000
#: Sets post one more rare shingle for each so many members.
SIZE_PER_SHARED = 40
_ODD = 0x9E3779B97F4A7C15


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def mixed(values):
    import numpy as np

    values = (values ^ values >> np.uint64(31)) * np.uint64(_ODD)
    return values ^ values >> np.uint64(29)


def shingle_set(text: str | None, hashes: WordHashes, shingle_words: int):
    """Sorted distinct hashes of a text's shingles; fewer words than a shingle has form one, no words none."""
    import numpy as np

    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    words = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_ODD) + words[i:len(words) - width + 1 + i]
    return np.unique(mixed(total))


def least_overlap(size: int, percent: int) -> int:
    """The fewest members that a similar set shares with a set of ``size`` members."""
    return -(-percent * size // 100)


def shared_at_least(size: int) -> int:
    """Rare shingles that a set has in common with each similar set that is not smaller.

    Posting one more shingle of each set than similar sets can differ in gives one in common; every
    further one gives another. Sets that share fewer with all others together need no comparison.
    """
    return 1 + size // SIZE_PER_SHARED


def sets_and_counters(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``key, doc_id, set_id, size`` of every document, with the ``members`` of small sets; and counter slices.

    ``set_id`` is null for documents without words. Rows with a ``slice`` hold ``places`` in it and ``counts``.
    """
    def describe(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        hashes, counters, held = WordHashes(), np.zeros(COUNTERS, np.int64), []
        kinds = [("key", pa.string()), ("doc_id", pa.int64()), ("set_id", pa.int64()), ("size", pa.int64()),
                 ("members", pa.list_(pa.int64())), ("slice", pa.int32()), ("places", pa.binary()), ("counts", pa.binary())]

        def rows(n, **columns):
            return pa.RecordBatch.from_arrays([pa.array(columns[c], k) if c in columns else pa.nulls(n, k) for c, k in kinds],
                                              names=[c for c, _ in kinds])

        def count():
            nonlocal counters
            counters += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNTERS)
            held.clear()

        for batch in batches:
            ids, sizes, members = [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), hashes, shingle_words)
                held.append((found & np.uint64(COUNTERS - 1)).astype(np.uint32))
                ids.append(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).astype(np.int64) if len(found) else None)
                sizes.append(len(found))
                members.append(found.view(np.int64) if 0 < len(found) <= LARGEST_LIGHT else None)
                if len(held) == 2000:
                    count()
            yield rows(len(ids), key=batch.column(0), doc_id=batch.column(1), set_id=ids, size=sizes, members=members)
        if held:
            count()
        for number, part in enumerate(counters.reshape(-1, SLICE)):
            places = np.flatnonzero(part)
            if len(places):
                yield rows(1, slice=[number], places=[places.astype("<u2").tobytes()], counts=[part[places].astype("<i8").tobytes()])

    return docs.select(row_key().alias("key"), F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "key string, doc_id long, set_id long, size long, members array<long>, slice int, places binary, counts binary")


def total_counters(slices: DataFrame):
    """All counters as one array. They are added up slice by slice; their number does not depend on the corpus."""
    import numpy as np

    def add_up(batches):
        import pyarrow as pa

        sums: dict = {}
        for batch in batches:
            for number, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums.setdefault(number, np.zeros(SLICE, np.int64))[np.frombuffer(places, "<u2")] += np.frombuffer(counts, "<i8")
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()])],
                                             names=["slice", "total"])

    counters = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for row in slices.repartition("slice").mapInArrow(add_up, "slice int, total binary").collect():
        counters[row["slice"]] = np.frombuffer(row["total"], np.int64)
    return counters.ravel()


def rare_shingles(docs: DataFrame, counters, shingle_words: int, percent: int) -> DataFrame:
    """``token, set_id, size, seen``: the rarest shingles of every set, enough for similar sets to share some.

    ``seen`` is at least the number of documents with the shingle; shingles of one document are left out.
    """
    counts = docs.sparkSession.sparkContext.broadcast(counters)

    def post(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        hashes = WordHashes()
        for batch in batches:
            out = []
            for text in batch.column(0):
                found = shingle_set(text.as_py(), hashes, shingle_words)
                seen = counts.value[(found & np.uint64(COUNTERS - 1)).astype(np.int64)]
                first = np.lexsort((found, seen))[:len(found) - least_overlap(len(found), percent) + shared_at_least(len(found))]
                first = first[seen[first] > 1]
                if len(first):
                    set_id = np.uint64(xxhash.xxh64_intdigest(found.tobytes())).astype(np.int64)
                    out.append((found[first].view(np.int64), np.full(len(first), set_id), np.full(len(first), len(found)), seen[first]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["token", "set_id", "size", "seen"])

    return docs.select("text").mapInArrow(post, "token long, set_id long, size long, seen long")


def enumerated_subsets(small: DataFrame, percent: int) -> DataFrame:
    """``token, set_id, size`` for every subset of small sets that can be the intersection with a similar set."""
    def enumerate_all(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            out = []
            for set_id, members in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.array(members, np.int64).view(np.uint64)
                whole = np.bitwise_xor.reduce(values)
                for left_out in range(len(values) - least_overlap(len(values), percent) + 1):
                    rest = np.array([whole ^ np.bitwise_xor.reduce(values[list(c)]) if c else whole for c in
                                     combinations(range(len(values)), left_out)], np.uint64)
                    tokens = mixed(rest + np.uint64(len(values) - left_out)).view(np.int64)
                    out.append((tokens, np.full(len(tokens), set_id), np.full(len(tokens), len(values))))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["token", "set_id", "size"])

    return small.select("set_id", "members").mapInArrow(enumerate_all, "token long, set_id long, size long")


def cheapest_boundary(costs: dict[int, tuple[int, int]], percent: int) -> int:
    """Largest size of light sets, from the number of sets and the list entries to scan of each small size."""
    def cost(boundary: int) -> int:
        rows = sum(n * sum(comb(s, d) for d in range(s - least_overlap(s, percent) + 1)) for s, (n, _) in costs.items() if s <= boundary)
        return rows + sum(scanned for s, (_, scanned) in costs.items() if s >= least_overlap(boundary + 1, percent))

    return min(range(LARGEST_LIGHT + 1), key=lambda boundary: (cost(boundary), boundary))


def inverted_lists(docs: DataFrame, described: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``token, set_id, size`` of lists with several sets; two similar sets that differ stand in one list."""
    counters = total_counters(described.where("slice is not null").select("slice", "places", "counts"))
    rare = saved(rare_shingles(docs, counters, shingle_words, percent).distinct())
    small = described.where("members is not null").groupBy("set_id").agg(F.first("members").alias("members"), F.first("size").alias("size"))
    numbers = {r["size"]: r["n"] for r in small.groupBy("size").agg(F.count("*").alias("n")).collect()}
    scans = rare.where(F.col("size") <= LARGEST_LIGHT).groupBy("size").agg(F.sum("seen").alias("seen"))
    scanned = {r["size"]: r["seen"] for r in scans.collect()}
    boundary = cheapest_boundary({s: (n, scanned.get(s, 0)) for s, n in numbers.items()}, percent)
    postings = rare.where(F.col("size") >= least_overlap(boundary + 1, percent)).select("token", "set_id", "size")
    smallest = F.ceil(F.col("size") * percent / 100)
    for _ in range(2):  # Sets that go leave shorter lists, so look twice.
        posted = saved(in_shared_lists(postings))
        enough = posted.groupBy("set_id").agg(F.count("*").alias("n"), F.first("size").alias("size")).where(F.col("n") >= 1 + F.floor(smallest / SIZE_PER_SHARED))
        postings = posted.join(saved(enough.select("set_id")), "set_id").select("token", "set_id", "size")
    return saved(in_shared_lists(postings.unionByName(enumerated_subsets(small.where(F.col("size") <= boundary), percent))))


def in_shared_lists(entries: DataFrame) -> DataFrame:
    """The entries of lists with several sets, with the length of their list as ``held``."""
    shared = saved(entries.groupBy("token").agg(F.count("*").alias("held")).where("held > 1"))
    return entries.join(shared, "token")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose sets are similar, by exact intersection.

    Pairs have a ``part``, so that a set compared with very many others is sent to several tasks.
    """
    targets = saved(pairs.select("dst", "part").distinct().join(sets.select(F.col("set_id").alias("dst"), F.col("members").alias("_b")), "dst"))
    both = pairs.join(sets.select(F.col("set_id").alias("src"), F.col("members").alias("_a")), "src").join(targets, ["dst", "part"])
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("src", "dst")


def part_of(column: str) -> Column:
    """Part of a list that a set belongs to: lists have as many parts as they have thousands of sets."""
    return F.pmod(F.xxhash64(column), F.ceil(F.col("held") / PART_SETS)).cast("int")


def grouped_sets(spark: SparkSession, lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the sets that a chain of similar pairs joins."""
    def sizes_fit(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    links = spark.createDataFrame([], "src long, dst long")
    labelled, groups, before, turn = lists.withColumn("label", F.col("set_id")), None, None, 0
    while True:
        by_label = labelled.groupBy("token", "label").agg(F.count("*").cast("double").alias("n"))
        per_list = by_label.groupBy("token").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"), F.sum("n").alias("n"))
        open_pairs, entries = per_list.agg(F.coalesce(F.sum("open"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0.0))).first()
        if open_pairs == 0 and groups is not None:
            return groups
        if open_pairs <= 4 * entries or before is not None and open_pairs > before / 2:
            break
        # Every set of a list is compared with one that all lists prefer alike.
        pivot = F.min(F.struct(F.xxhash64("set_id", F.lit(turn)).alias("order"), F.col("set_id").alias("dst"), F.col("size").alias("dst_size"),
                               F.col("label").alias("dst_label")))
        pivots = saved(labelled.groupBy("token").agg(pivot.alias("p")).select("token", "p.*"))
        pairs = labelled.join(pivots, "token").where((F.col("label") != F.col("dst_label")) & sizes_fit("size", "dst_size")) \
            .groupBy(F.col("set_id").alias("src"), "dst").agg(F.max(part_of("set_id")).alias("part"))
        links = saved(links.unionByName(similar_pairs(saved(pairs), sets, percent)))
        groups = saved(connected_components(spark, links))
        labelled = saved(lists.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                         .withColumn("label", F.coalesce("component", "set_id")).drop("component"))
        before, turn = open_pairs, turn + 1
    # What is left: pairs across groups of one list, in squares of parts.
    several = saved(labelled.groupBy("token").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a <> b").select("token"))
    rest = labelled.join(several, "token").withColumn("own", part_of("set_id"))
    parts = F.sequence(F.lit(0), (F.ceil(F.col("held") / PART_SETS) - 1).cast("int"))
    left = rest.select("token", F.col("set_id").alias("src"), F.col("size").alias("src_size"), F.col("label").alias("src_label"),
                       F.col("own").alias("row"), F.explode(parts).alias("column"))
    right = rest.select("token", F.col("set_id").alias("dst"), F.col("size").alias("dst_size"), F.col("label").alias("dst_label"),
                        F.col("own").alias("column"), F.explode(parts).alias("row"))
    across = left.join(right, ["token", "row", "column"]).where(
        (F.col("src") < F.col("dst")) & (F.col("src_label") != F.col("dst_label")) & sizes_fit("src_size", "dst_size"))
    # Similar sets share several lists, unless they are small enough to have met by one common subset.
    smaller = F.least("src_size", "dst_size")
    met = across.groupBy("src", "dst").agg(F.max("row").alias("part"), F.count("*").alias("lists"), F.first(smaller).alias("size"))
    pairs = saved(met.where((F.col("size") <= LARGEST_LIGHT) | (F.col("lists") >= 1 + F.floor(F.col("size") / SIZE_PER_SHARED))).select("src", "dst", "part"))
    return connected_components(spark, saved(links.unionByName(similar_pairs(pairs, sets, percent))))


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    ``component_id`` is the smallest id that a chain of similar documents reaches, the document's own
    included; null ids are passed over. Texts without words, null ones too, are linked with nothing.
    Equal rows share a group, other columns are ignored, and no documents give no rows. ``percent`` is 1 to 100.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shingle-sets")
    sets_and_counters(docs, shingle_words).write.parquet(path)
    described = spark.read.parquet(path)
    lists = inverted_lists(docs, described, shingle_words, percent)
    found = described.where("slice is null")
    # Whole sets are needed of the listed sets alone, from one document each.
    needed = found.join(lists.select("set_id").distinct(), "set_id").groupBy("set_id").agg(F.min("key").alias("key"))
    texts = docs.select(row_key().alias("key"), "text").join(broadcast_if_small(saved(needed)), "key")

    def whole(batches):
        import numpy as np
        import pyarrow as pa

        hashes = WordHashes()
        for batch in batches:
            members = [shingle_set(t.as_py(), hashes, shingle_words).view(np.int64) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(members, pa.list_(pa.int64()))], names=["set_id", "members"])

    sets = saved(texts.select("set_id", "text").mapInArrow(whole, "set_id long, members array<long>").dropDuplicates(["set_id"]))
    groups = grouped_sets(spark, lists, sets, percent)
    least = found.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    grouped = saved(least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")))
    smallest = saved(grouped.groupBy("component").agg(F.min("least").alias("component_id")))
    named = saved(grouped.join(smallest, "component").select("set_id", "component_id"))
    return found.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def shingle_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and group of every document of ``documents``."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
