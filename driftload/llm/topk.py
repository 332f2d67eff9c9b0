"""Exact top-k search by inner product, reading sorted lists without random access.

Each block of candidates keeps one list per dimension, sorted by value. A query reads every list from the end that suits the
sign of its own component. What it has read bounds each candidate's score from below and above. When a
candidate's upper bound falls under the k-th best lower bound it can't qualify; when few are left,
their scores are resolved. Queries of a block read their lists together, so bounds are matrix products.
Blocks of queries meet blocks of candidates, so memory doesn't grow with either.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows of a candidate block and of a query block, on average.
CANDIDATES = 8192
QUERIES = 2048
# The shares of every list that are read before bounds are taken.
DEPTHS = (0.5, 0.85, 0.9, 0.95)


def best(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of vectors that include its k best, ties with the k-th too."""
    n = len(vectors)
    small = vectors.shape[1] * float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) < 2**23
    vectors, queries = (x.astype(np.float32 if small else np.float64) for x in (vectors, queries))
    found = settled(queries, vectors, k)
    active = np.flatnonzero([f is None for f in found])
    if len(active):  # these lists are read to their ends
        scores = queries[active] @ vectors.T
        bar = np.partition(scores, max(0, n - k), axis=1)[:, max(0, n - k)]
        for i, q in enumerate(active):
            found[q] = np.flatnonzero(scores[i] >= bar[i])
    return found


def settled(queries: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray | None]:
    """Like ``best``, from bounds alone; None for a query whose bounds leave too many vectors."""
    n = len(vectors)
    order = np.argsort(-vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    found: list[np.ndarray | None] = [None] * len(queries)
    active = np.arange(len(queries))
    for depth in DEPTHS:
        read = int(n * depth)
        if read < 1 or n <= 8 * k or not len(active):
            break
        top, bottom = place < read, place >= n - read
        a, b = up[active], down[active]
        lower = a @ np.where(top, vectors, lists[-1]).T + b @ np.where(bottom, vectors, lists[0]).T
        upper = a @ np.where(top, vectors, lists[read - 1]).T + b @ np.where(bottom, vectors, lists[n - read]).T
        bar = np.partition(lower, n - k, axis=1)[:, n - k]
        left = upper >= bar[:, None]
        done = left.sum(axis=1) <= n // 8
        for i in np.flatnonzero(done):
            found[active[i]] = np.flatnonzero(left[i])
        active = active[~done]
    return found


def every_block(n: int) -> F.Column:
    """A row for each of n blocks."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def search(vectors: DataFrame, is_query: F.Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the k others with the largest inner product.

    Components x count as ``floor(scale * x)``. Ties go to the smaller id. Vectors that are null or hold null or
    non-finite components take no part, nor do rows without an id; repeated rows of one id count once. Vectors are compared with vectors of their length.
    """
    x = F.col("vector")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    rows = (
        vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & x.isNotNull() & whole)
        .dropDuplicates(["id"])
        .select("id", "is_query", F.size(x).alias("length"), F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vector"))
    )
    total, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = max(1, math.ceil(total / CANDIDATES)), max(1, math.ceil(asked / QUERIES))
    spread = F.xxhash64("id")
    candidates = rows.select("id", "vector", "length", F.pmod(spread, F.lit(across)).cast("int").alias("c"), every_block(down).alias("q"))
    queries = rows.where("is_query").select("id", "vector", "length", F.pmod(spread, F.lit(down)).cast("int").alias("q"), every_block(across).alias("c"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return table["id"].to_numpy(), flat.reshape(len(table), -1)

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        out = [np.zeros((3, 0), np.int64)]
        if len(asking) and len(there):
            (own, q), (ids, v) = matrix(asking), matrix(there)
            for i, near in enumerate(best(q, v, k + 1)):  # one more, as the query itself may be among them
                near = near[ids[near] != own[i]]
                scores = v[near] @ q[i]
                first = np.lexsort((ids[near], -scores))[:k]
                out.append(np.stack([np.full(len(first), own[i]), ids[near][first], scores[first]]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1), strict=True)))

    keys = ["length", "q", "c"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return search(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
