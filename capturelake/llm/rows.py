"""Reading corpus tables and telling their rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.operators.small import broadcast_if_small
from capturelake.session import checkpoint_root, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def row_key(*more: str) -> Column:
    """Identity of a document row that does not depend on how rows are partitioned.

    Made of ``doc_id`` (may be null), a hash of ``text`` and any further columns. Only rows equal
    in all of these share a key, and every operator gives such rows the same result.
    """
    return F.concat_ws("-", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text", *more)))


def lines_of_unlike_documents(docs: DataFrame, at_least: int, *group: str) -> DataFrame:
    """``line`` (with the columns ``group``) of lines that stand in ``at_least`` or more unlike documents of a group.

    ``docs`` has the distinct line hashes of each document as array ``own``. Equal documents count once.
    So do copies that differ only in lines common elsewhere, like the header of each site: a document is
    told by one of its lines that is not common itself or, if all are, by its least common line.
    """
    contents = saved(docs.groupBy(*group, F.xxhash64(F.array_sort("own")).alias("content")).agg(F.first("own").alias("own")))
    each = contents.select(*group, "content", F.explode("own").alias("line"))
    common = by_key(each.groupBy(*group, "line").agg(F.count("*").alias("n")).where(F.col("n") >= at_least))
    held = each.join(common, [*group, "line"]).groupBy(*group, "content").agg(F.collect_list(F.struct("n", "line")).alias("common"))
    told = F.coalesce(F.array_min(F.array_except("own", "common.line")), F.array_min("common")["line"])
    beside = contents.join(held, [*group, "content"]).select(*group, told.alias("told"), F.explode("common.line").alias("line"))
    return beside.distinct().groupBy(*group, "line").agg(F.count("*").alias("n")).where(F.col("n") >= at_least).select(*group, "line")


def keyed(docs: DataFrame, *more: str) -> DataFrame:
    """The whole row as struct ``row`` with its ``key``: no other column name can clash."""
    return docs.select(row_key(*more).alias("key"), F.struct("*").alias("row"))


def saved(df: DataFrame) -> DataFrame:
    """The frame written to the shared checkpoint folder and read back from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def by_key(counted: DataFrame) -> DataFrame:
    """An aggregate, saved for joining rows with it on its own keys, of which one may hold most of the rows.

    Few rows are broadcast. More are dealt out evenly: with their partitioning by key gone, Spark shuffles both
    sides and can split the rows of a very common key over several tasks.
    """
    return broadcast_if_small(saved(counted.hint("rebalance")))
