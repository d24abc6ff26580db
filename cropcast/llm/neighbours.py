"""Nearest neighbours by collision counting over single projections (query-aware hashing).

Vectors are dealt into blocks. In a block, each random projection has its own
sorted array. A query opens a window around its own projection in every array
and widens it round by round (virtual rehashing). A vector that lies in enough
windows is verified by its exact distance. A query is done when its k-th best
distance lies within the radius that the windows stand for, since nearer
vectors would have collided too. There is no cap on candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 128
#: Half the window's width, in units of the radius.
HALF_WIDTH = 0.9
#: Deviations below the expected collisions at the radius that still make a candidate.
SLACK = 1.5
FIRST_RADIUS, GROWTH = 1 / 16, 1.15
#: Rows in a block; a task holds one block of either side.
VECTORS_A_BLOCK, QUERIES_A_BLOCK = 8192, 512
SEED = 20_240_601


def least_collisions() -> int:
    """Windows that a vector at the radius hits, less the slack."""
    hit = math.erf(HALF_WIDTH / math.sqrt(2))
    return math.floor(PROJECTIONS * hit - SLACK * math.sqrt(PROJECTIONS * hit * (1 - hit)))


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, vector position, distance) of the k nearest found for each query, its own id left out."""
    size = len(vectors)
    directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
    projected = (vectors @ directions).T
    order = np.argsort(projected, axis=1, kind="stable").astype(np.int32)
    projected = np.take_along_axis(projected, order, axis=1)
    centre = (queries @ directions).T
    low = np.stack([np.searchsorted(line, at) for line, at in zip(projected, centre, strict=True)])
    high = low.copy()
    collisions = np.zeros((len(queries), size), np.int16)
    distance = np.full((len(queries), size), np.inf)
    unseen = ids[None, :] != query_ids[:, None]
    wanted = np.minimum(k, unseen.sum(axis=1))
    open_queries = np.flatnonzero(wanted)
    # Norms of very small vectors may come out as 0, from which the radius could not grow.
    radius = max(FIRST_RADIUS * float(np.median(np.linalg.norm(vectors, axis=1))), np.finfo(float).tiny)
    while len(open_queries):
        reach, still_open = HALF_WIDTH * radius, []
        at = centre[:, open_queries]
        new_low = np.stack([np.searchsorted(line, x - reach) for line, x in zip(projected, at, strict=True)])
        new_high = np.stack([np.searchsorted(line, x + reach, "right") for line, x in zip(projected, at, strict=True)])
        for column, query in enumerate(open_queries):
            entered = [
                line[start:stop]
                for line, a, b, c, d in zip(order, new_low[:, column], low[:, query], high[:, query], new_high[:, column], strict=True)
                for start, stop in ((a, b), (c, d))
                if start < stop
            ]
            if entered:
                collisions[query] += np.bincount(np.concatenate(entered), minlength=size).astype(np.int16)
            low[:, query], high[:, query] = new_low[:, column], new_high[:, column]
            found = np.flatnonzero(unseen[query] & (collisions[query] >= least_collisions()))
            unseen[query, found] = False
            distance[query, found] = np.sqrt(((vectors[found] - queries[query]) ** 2).sum(axis=1))
            if np.partition(distance[query], wanted[query] - 1)[wanted[query] - 1] > radius and unseen[query].any():
                still_open.append(query)
        open_queries = np.array(still_open, int)
        radius *= GROWTH
    best = [np.lexsort((ids, row))[:count] for row, count in zip(distance, wanted, strict=True)]
    query = np.repeat(np.arange(len(queries)), wanted)
    vector = np.concatenate(best) if best else np.zeros(0, int)
    return query, vector, distance[query, vector]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest found for each query, by Euclidean distance.

    Both tables have an id and a vector. A query never finds its own id. Ties
    go to the smaller id, and repeated rows count once. Vectors that are null,
    zero or not finite take no part; others are compared at equal dimension.
    Every block of queries meets every block of vectors.
    """

    def rows(table: DataFrame) -> DataFrame:
        row = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return row.where(usable(F.col("vector")) & F.col("id").isNotNull()).distinct()

    vectors, queries = rows(vectors), rows(queries)
    vector_blocks = max(1, math.ceil(vectors.count() / VECTORS_A_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_A_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias(own)
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other)
        return table.select("id", "vector", F.size("vector").alias("dimension"), block, every)

    keys = ["dimension", "vector_block", "query_block"]
    left = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    right = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(table.num_rows, -1)

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        if not block.num_rows or not wanted.num_rows:
            return pa.table({"query_id": block["id"][:0], "id": block["id"][:0], "score": pa.array([], pa.float64())})
        ids, query_ids = block["id"].to_numpy(), wanted["id"].to_numpy()
        query, vector, distance = search_block(ids, matrix(block), query_ids, matrix(wanted), k)
        return pa.table({"query_id": query_ids[query], "id": ids[vector], "score": distance})

    kind = vectors.schema["id"].dataType.simpleString()
    found = left.cogroup(right).applyInArrow(search, f"query_id {kind}, id {kind}, score double")
    found = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
