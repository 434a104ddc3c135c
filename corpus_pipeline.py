"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes a session, the documents that the step before it
kept and the folder of tables, and returns documents with the same columns; the last returns the
pieces of the packed sequences. :func:`run` applies them to the ``documents`` table and writes the
result of every step to the shared working folder, so a lost executor never costs an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capturelake.llm.line_spread import without_spread_lines
from capturelake.llm.packing import pack_corpus
from capturelake.llm.pii_spans import redacted
from capturelake.llm.quality_rules import without_low_quality
from capturelake.llm.rows import read_table
from capturelake.llm.simhash_groups import without_near_duplicates
from capturelake.session import work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and lines that are boilerplate on their host."""
    return without_low_quality(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes boilerplate lines that many sites share."""
    return without_spread_lines(docs).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training sequences."""
    return pack_corpus(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns what the last one does."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
