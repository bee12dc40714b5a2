"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks. In a block every dimension has a list of the vectors
sorted by that component. A query reads its lists from the end that favours it, all to
the same depth, and scores each vector it meets in full. No unread vector can score
more than the sum of the query's components times the list values at that depth; once
this bound is below the k-th best score, the block is done. The blocks' best are merged.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.tables import read

BLOCK_ROWS = 8192
FIRST_DEPTH = 32


class SortedLists:
    """One block of integer vectors with a sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to smaller ids, without ``query_id``."""
        n = len(self.ids)
        axes = np.flatnonzero(query)
        up, down = axes[query[axes] > 0], axes[query[axes] < 0]
        seen = np.zeros(n, dtype=bool)
        found, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        read, depth = 0, min(FIRST_DEPTH, n) if len(axes) else n
        while True:
            met = np.zeros(n, dtype=bool)
            if len(axes):
                met[self.order[n - depth : n - read, up]] = True
                met[self.order[read:depth, down]] = True
            else:
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            new = new[self.ids[new] != query_id]
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            keep = np.lexsort((found, -scores))[:k]
            found, scores = found[keep], scores[keep]
            if depth == n:
                break
            bound = self.values[n - depth, up] @ query[up] + self.values[depth - 1, down] @ query[down]
            if len(found) == k and scores[-1] > bound:
                break
            read, depth = depth, min(2 * depth, n)
        return self.ids[found], scores


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of integers; float64 holds them exactly while every score stays below 2**53."""
    out = np.stack(vectors.to_numpy()).astype(np.int64)
    largest = float(np.abs(out.astype(np.float64)).max(initial=0))
    return out.astype(np.float64) if largest**2 * out.shape[1] < 2**53 else out


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best candidates of each query: query_id, rank, vec_id and score.

    Both sides are rows of (vec_id, vector), vectors being integer arrays. A candidate
    is compared with the queries of its own length, and never with the query of its
    own id. Every block of queries meets every block of candidates once, so a task
    holds ``block_rows`` of each, however large the tables are.
    """
    many, asked = candidates.count(), queries.count()
    blocks, query_blocks = max(1, -(-many // block_rows)), max(1, -(-asked // block_rows))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select(
            F.col("vec_id").cast("long"), "vector", F.size("vector").alias("length"),
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def search(key: tuple, asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        if len(asked) and len(given):
            vectors, questions = _matrix(given["vector"]), _matrix(asked["vector"])
            if vectors.dtype != questions.dtype or vectors.dtype == np.float64 and (
                float(np.abs(vectors).max(initial=0)) * float(np.abs(questions).max(initial=0)) * vectors.shape[1] >= 2**53
            ):
                vectors, questions = vectors.astype(np.int64), questions.astype(np.int64)
            lists = SortedLists(given["vec_id"].to_numpy(), vectors)
            for query_id, query in zip(asked["vec_id"].to_numpy(), questions):
                ids, scores = lists.best(query_id, query, k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    key = ["block", "query_block", "length"]
    per_block = (
        dealt(queries, "query_block", query_blocks, "block", blocks)
        .groupBy(*key)
        .cogroup(dealt(candidates, "block", blocks, "query_block", query_blocks).groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return per_block.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def scaled(embedding: str, scale: int = 1024) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner product.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    vectors = read(spark, sf_dir, "embeddings").where(usable).select("vec_id", scaled("embedding").alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
