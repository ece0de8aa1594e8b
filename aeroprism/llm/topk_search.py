"""Exact search for the highest inner products, with a pivot table.

Vectors get one component more, so that all candidates have the same length;
the highest inner product then belongs to the nearest vector. Distances to many
pivots are computed once per block. By the triangle inequality, each pivot gives
a lower bound on a query's distance to a candidate, and the largest counts.
Candidates are scored in the order of their bounds until no other can win.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroprism.llm.vectors import is_finite, matrix
from aeroprism.session import persist

CANDIDATE_ROWS = 16_384
QUERY_ROWS = 512
PIVOTS = 48
STEP = 256


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """``(query, id, score)`` of each query's ``k`` best in one block of integers.

    Equal scores go to the smaller id; a query's own id is no candidate.
    """
    exact, wide = vectors.astype(np.int64), vectors.astype(np.float64)
    norms = np.einsum("ij,ij->i", wide, wide)
    top = norms.max()
    lifted = np.column_stack([wide, np.sqrt(top - norms)])
    pivots = lifted[np.unique(np.linspace(0, len(ids) - 1, min(PIVOTS, len(ids))).astype(int))]
    asked = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])

    def distances(rows: np.ndarray) -> np.ndarray:
        square = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T
        return np.sqrt(np.maximum(square, 0))

    table, found = np.ascontiguousarray(distances(lifted).T), []
    for query, own, to, size in zip(queries.astype(np.int64), query_ids, distances(asked), (asked ** 2).sum(1)):
        bound = np.zeros(len(ids))
        for pivot, distance in zip(table, to):
            np.maximum(bound, np.abs(pivot - distance), out=bound)
        # Rounding may not cost a winner.
        limit = (size + top - bound ** 2) / 2 + 1e-6 * (size + top) + 1
        order = np.argsort(-limit)
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(best) == k and limit[order[at]] < best[-1]:
                break
            near = order[at:at + STEP]
            near = near[ids[near] != own]
            best_ids, best = np.append(best_ids, ids[near]), np.append(best, exact[near] @ query)
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
        found.extend((int(own), int(i), int(s)) for i, s in zip(best_ids, best))
    return found


def top_inner_products(vectors: DataFrame, is_query: Column, spark: SparkSession, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 10, scale: int = 1024) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the ``k`` best rows for each query.

    Each component x counts as floor(scale * x), and scores are 64-bit integers.
    Vectors that are null or hold null, NaN or infinity take no part, nor do
    rows without an id; only vectors of one dimension are compared. Repeated
    rows are candidates each, but a query is asked once per id and vector.
    """
    whole = F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = persist(vectors.where(is_finite(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), whole.alias("vector"),
        F.size(vector_col).alias("dim")).where("dim > 0"), spark, "whole-vectors")
    sizes = persist(rows.groupBy("dim").agg(
        F.ceil(F.count("*") / CANDIDATE_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count_if("asks") / QUERY_ROWS).cast("int").alias("sets")).where("sets > 0"), spark, "vector-sizes")
    dealt = rows.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, "dim")
    candidates = dealt.select(
        "dim", "id", "vector", F.pmod(F.xxhash64("id", "vector"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("sets") - 1)).alias("set"))
    queries = dealt.where("asks").select("dim", "id", "vector", "blocks", "sets").distinct().select(
        *(F.col(name).alias(name) for name in ("dim", "id", "vector")), F.pmod(F.xxhash64("id"), "sets").cast("int").alias("set"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_in_block(matrix(left["vector"]), left["id"].to_numpy(), matrix(right["vector"]),
                              right["id"].to_numpy(), k) if len(left) and len(right) else []
        return pa.table({n: pa.array([x[i] for x in found], pa.int64()) for i, n in enumerate(("query_id", "id", "score"))})

    on = ("dim", "set", "block")
    best = queries.groupBy(*on).cogroup(candidates.groupBy(*on)).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
