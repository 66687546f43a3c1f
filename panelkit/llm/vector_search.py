"""Exact top-k inner products by Fagin's threshold algorithm.

Vectors are dealt into blocks.  A block keeps one list per dimension, sorted by
that component, and reads all lists from both ends in growing steps.  Vectors
met for the first time are scored in full.  The product of a query with the
values reached so far bounds every vector not met yet, so a query leaves a
block as soon as this bound is below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.groups import sorted_groups
from panelkit.session import materialize, ship_package

#: Vectors and queries that one comparison holds.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
FIRST_DEPTH = 8


def scaled_components(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if any is null, infinite or not a number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors of a block for each query: positions of queries and vectors, and scores.

    Ties go to the smaller id; a vector with the query's own id takes no part.
    """
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    n = len(ids)
    # One number holds a score and, below it, the order of ids.
    worst = np.int64(-(1 << 62))
    best = np.full((len(queries), k), worst, dtype=np.int64)
    lists = np.argsort(vectors, axis=0)
    met = np.zeros(n, dtype=bool)
    active, depth, done = np.arange(len(queries)), 0, 0
    positive, negative = np.maximum(queries, 0), np.minimum(queries, 0)
    depth = FIRST_DEPTH
    while len(active):
        reach = min(depth, n)
        new = np.zeros(n, dtype=bool)
        new[lists[done:reach]] = True
        new[lists[n - reach:n - done]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        if len(new):
            scores = (queries[active] @ vectors[new].T).astype(np.int64) * n + (n - 1 - new)
            own = np.searchsorted(ids[new], query_ids[active])
            for side in range(int((np.diff(ids) == 0).any()) * n + 1):
                at = np.minimum(own + side, len(new) - 1)
                same = ids[new][at] == query_ids[active]
                if not same.any():
                    break
                scores[np.flatnonzero(same), at[same]] = worst
            if len(new) > k:
                scores = -np.partition(-scores, k - 1, axis=1)[:, :k]
            best[active] = -np.sort(-np.concatenate([best[active], scores], axis=1), axis=1)[:, :k]
        if reach >= (n + 1) // 2:
            break
        top, bottom = vectors[lists[n - reach], np.arange(vectors.shape[1])], vectors[lists[reach - 1], np.arange(vectors.shape[1])]
        bound = positive[active] @ top + negative[active] @ bottom
        active = active[best[active, k - 1] // n <= bound]
        done, depth = reach, depth * 2
    rows, columns = np.nonzero(best != worst)
    found = best[rows, columns]
    return rows, by_id[n - 1 - found % n], found // n


def _search(k: int):
    def matrix(group: pa.Table) -> np.ndarray:
        column = group.column("vector").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        lengths = column.value_lengths().to_numpy()
        out = np.zeros((len(lengths), int(lengths.max(initial=0))))
        out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["vector_block", "query_block"]):
            asks = group.column("asks").to_numpy()
            ids, all_vectors = group.column("id").to_numpy(), matrix(group)
            if asks.all() or not asks.any() or not all_vectors.shape[1]:
                continue
            query_ids, vector_ids = ids[asks], ids[~asks]
            rows, found, scores = block_top_k(all_vectors[asks], query_ids, all_vectors[~asks], vector_ids, k)
            yield pa.RecordBatch.from_arrays([pa.array(query_ids[rows]), pa.array(vector_ids[found]), pa.array(scores)],
                                             ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k highest integer inner products.

    Both tables have an id and a vector, whose components count as
    floor(64 * x).  Ties go to the smaller id, and a query never finds its own
    id.  Rows whose id or vector is null, or whose vector holds a null or
    non-finite component, take no part.  Of vectors of different length the
    shorter counts as filled up with zeros.  Sums must stay below 2**53.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        return materialize(df.select(F.col(id_col).cast("bigint").alias("id"), scaled_components(F.col(vector_col)).alias("vector"))
                           .where("id is not null and vector is not null"))

    known, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    blocks = -(-known.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    # Every block of queries meets every block of vectors once.
    dealt = (known.select("id", "vector", F.lit(False).alias("asks"), one(blocks).alias("vector_block"), every(query_blocks).alias("query_block"))
             .union(asked.select("id", "vector", F.lit(True).alias("asks"), every(blocks).alias("vector_block"), one(query_blocks).alias("query_block"))))
    found = (dealt.repartition(blocks * query_blocks, "vector_block", "query_block").sortWithinPartitions("vector_block", "query_block")
             .mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
