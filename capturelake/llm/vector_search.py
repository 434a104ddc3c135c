"""Exact nearest vectors by exhaustive term-at-a-time accumulation.

Vectors become whole numbers, floor(256 x) of each component. Queries and candidates are dealt into
blocks of bounded size, and every pair of blocks is one group of work. In a group the candidates form
postings, one array of weights per component; the non-zero components of a query scatter their
weighted postings into a dense array of scores, from which the best are selected by partition. The
best of all blocks are merged per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capturelake.llm.rows import read_table, saved

TOP = 5
SCALE = 256
QUERY_EVERY = 50
QUERY_BLOCK = 2_000
CANDIDATE_BLOCK = 20_000


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``terms``; vectors that are null or hold null, infinite or NaN components are left out."""
    known = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(known).select(F.col("vec_id").cast("long"), terms.alias("terms"))


def best_of_block(queries, candidates, top: int):
    """Rows ``query_id, vec_id, score, own`` of the best candidates of a block for each query."""
    import numpy as np
    import pandas as pd

    out = []
    for width, mine in queries.groupby(queries["terms"].map(len)):
        theirs = candidates[candidates["terms"].map(len) == width]
        if not len(theirs) or not width:
            continue
        postings = np.ascontiguousarray(np.stack(theirs["terms"].to_numpy()).T)
        ids, rows = theirs["vec_id"].to_numpy(), theirs["row"].to_numpy()
        scores = np.empty(len(ids), np.int64)
        for query_id, own, terms in zip(mine["vec_id"], mine["row"], mine["terms"]):
            scores[:] = 0
            for term in np.flatnonzero(terms):
                scores += terms[term] * postings[term]
            other = np.flatnonzero(rows != own)
            if len(other) > top:
                least = np.partition(scores[other], len(other) - top)[len(other) - top]
                other = other[scores[other] >= least]
            best = other[np.lexsort((ids[other], -scores[other]))][:top]
            out.append(pd.DataFrame({"query_id": query_id, "query_row": own, "vec_id": ids[best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "query_row": [], "vec_id": [], "score": []})


def top_vectors(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the highest inner products of each query with all candidates.

    Both sides have ``vec_id``, ``terms`` and ``row``, which tells rows apart: a candidate with the
    query's ``row`` is the query itself and is passed over. Ties go to the smaller ``vec_id``; vectors
    of different lengths do not meet. No queries or no other candidates give no rows.
    """
    query_blocks = queries.count() // QUERY_BLOCK + 1
    candidate_blocks = candidates.count() // CANDIDATE_BLOCK + 1

    def own(blocks: int):
        return F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = queries.withColumn("q", own(query_blocks)).withColumn("c", every(candidate_blocks))
    there = candidates.withColumn("c", own(candidate_blocks)).withColumn("q", every(query_blocks))
    found = asked.groupBy("q", "c").cogroup(there.groupBy("q", "c")).applyInPandas(
        lambda a, b: best_of_block(a, b, top), "query_id long, query_row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector of ``embeddings`` among all other vectors.

    Repeated rows are partners of each other, and each asks for itself.
    """
    vectors = saved(whole_vectors(read_table(spark, tables_dir, "embeddings")).withColumn("row", F.monotonically_increasing_id()))
    return top_vectors(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
