"""Quality rules with cross-document line frequency.

Lines are normalised (lower case, single spaces) and hashed, and each host's distinct documents that
hold a line are counted. A line above the limit is boilerplate and is removed; a document that loses
most of its words that way is depleted and is rejected, as are documents that fail the plain rules
on length and repetition. Copies of one document would push all its lines over the limit although
they are no boilerplate, so copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.rows import by_key, keyed, lines_of_unlike_documents, read_table, row_key, saved

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line in more documents of one host than this is boilerplate there.
MAX_DOCUMENTS_PER_HOST = 10
#: A document is depleted when boilerplate makes up more than this share of its words.
MAX_REMOVED_SHARE = 0.8
WHITE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    import numpy as np

    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(windows), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a whole text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """The measures of each document, with hash and word count of each of its lines (null: no word)."""
    schema = ("doc_id long, key string, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
              "n_repeat_words long, lines array<long>, line_words array<int>")

    def measured(batches):
        import pyarrow as pa
        import xxhash

        for batch in batches:
            rows, hashes, counts = [], [], []
            for text in batch.column(3).to_pylist():
                rows.append(measures(text))
                parts = [line.lower().split() for line in (text or "").split("\n")]
                hashes.append([xxhash.xxh64_intdigest(" ".join(p).encode("utf-8", "surrogatepass")) - (1 << 63) if p else None
                               for p in parts])
                counts.append([len(p) for p in parts])
            numbers = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *numbers, pa.array(hashes, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32()))],
                names=[f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), row_key(host).alias("key"),
                       F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text").mapInArrow(measured, schema)


def boilerplate_lines(measured: DataFrame, max_documents: int = MAX_DOCUMENTS_PER_HOST) -> DataFrame:
    """``host`` and ``line`` hash of lines in more than ``max_documents`` unlike documents of a host."""
    own = F.array_distinct(F.filter("lines", lambda h: h.isNotNull()))
    return lines_of_unlike_documents(measured.select("host", own.alias("own")), max_documents + 1, "host")


def quality_verdicts(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS_PER_HOST) -> DataFrame:
    """Measures and verdict of each document: ``base_failed``, ``kept`` and the numbers of ``removed_lines``.

    A null text has no words and fails; documents without a host share one; equal rows get equal
    verdicts. No documents give no rows.
    """
    measured = saved(document_measures(docs, host))
    lines = measured.select("key", "host", F.posexplode("lines").alias("number", "line")).where("line is not null")
    removed = lines.join(by_key(boilerplate_lines(measured, max_documents)), ["host", "line"]) \
        .groupBy("key").agg(F.collect_set("number").alias("removed_lines"))
    lost = F.aggregate("removed_lines", F.lit(0), lambda n, i: n + F.col("line_words")[i])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured.join(removed, "key", "left")
            .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
            .withColumn("removed_words", lost.cast("long")).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= MAX_REMOVED_SHARE * F.col("n_words")))
            .drop("lines", "line_words", "host"))


def without_low_quality(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that the rules keep, with their boilerplate lines taken out of ``text``."""
    verdicts = quality_verdicts(docs, host).where("kept").groupBy("key").agg(F.first("removed_lines").alias("removed"))
    kept_lines = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.size("removed") > 0, F.array_join(kept_lines, "\n")).otherwise(F.col("row.text"))
    return keyed(docs, host).join(verdicts, "key").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of ``documents``."""
    return quality_verdicts(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words")
