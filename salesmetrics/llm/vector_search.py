"""Exact top-k search by inner product with vector-approximation files.

Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search
methods in high-dimensional spaces" (1998). Small cells that stand for the vectors give an
upper and a lower bound for every score; exact vectors are read only from the best bound
down, until no bound left can reach the k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmetrics.llm.tables import stored

CELLS = 256  # a dimension, so that a cell's number takes a byte
VECTOR_BLOCK, QUERY_BLOCK, QUERIES_AT_ONCE = 4096, 16_384, 256
BLOCKS = ("width", "block", "query_block")
FOUND = "query_id long, vec_id long, score long"


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, without the query's own row.

    Both tables need ``vec_id`` (long) and ``vector`` (array of long); other columns are ignored.
    Only vectors of equal length are compared. Vectors that are null or hold a null take no
    part. Equal scores rank by the smaller ``vec_id``. Scores are exact up to 53 bits.

    Every block of queries meets every block of vectors in a task of its own. The first block's
    k-th score is a floor for the others, which return only what reaches it. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer than ``k`` rows if there
    are fewer vectors, none for an empty table.
    """
    vectors, queries = (x.select("vec_id", "vector", F.size("vector").alias("width")).where("vector is not null and not exists(vector, x -> x is null)") for x in (vectors, queries))
    vector_blocks, query_blocks = vectors.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda first, count: F.explode(F.sequence(F.lit(first), F.lit(count - 1)).cast("array<long>"))
    placed = vectors.withColumn("block", own(vector_blocks)).withColumn("query_block", every(0, query_blocks))
    asked = queries.withColumn("query_block", own(query_blocks))

    def meet(blocks: DataFrame, asking: DataFrame) -> DataFrame:
        return blocks.groupBy(*BLOCKS).cogroup(asking.groupBy(*BLOCKS)).applyInArrow(lambda x, y: search(x, y, k), FOUND)

    found = stored(meet(placed.where("block = 0"), asked.withColumns({"floor": F.lit(None).cast("long"), "block": F.lit(0).cast("long")})))
    if vector_blocks > 1:
        floors = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
        rest = asked.join(floors, "vec_id", "left").withColumn("block", every(1, vector_blocks))
        # Both sides may be one table; new columns tell them apart.
        found = found.union(meet(placed.where("block > 0"), rest.select(*(F.col(x).alias(x) for x in rest.columns))))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best ``k`` of a block of vectors for each of a block of queries, if they reach its floor."""
    found = [np.zeros((0, 3), np.int64)]
    if len(vectors) and len(queries):
        ids, exact = _matrix(vectors)
        query_ids, asked = _matrix(queries)
        floors = queries["floor"].cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy()
        file = approximate(exact)
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            upper = upper_bounds(*file, asked[some])
            upper[query_ids[some, None] == ids] = -np.inf
            for query_id, query, bounds, floor in zip(query_ids[some], asked[some], upper, floors[some]):
                best = read(bounds, exact, query, ids, k, floor)
                found.append(np.column_stack([np.full(len(best), query_id), best]))
    rows = np.concatenate(found)
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.ascontiguousarray(rows.T))))


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each component's cell, and where the cells of each dimension begin and how wide they are."""
    low = vectors.min(axis=0)
    width = np.maximum((vectors.max(axis=0) - low) / CELLS, 1.0)
    return np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8), low, width


def upper_bounds(cells: np.ndarray, low: np.ndarray, width: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The highest inner product with each query that a vector in these cells can have."""
    steps = queries * width
    # Short floats multiply faster; what they may lose is added.
    lost = np.abs(queries) @ (CELLS * width + np.abs(low)) * len(low) * np.finfo(np.float32).eps
    edge = queries @ low + np.maximum(steps, 0).sum(axis=1) + lost
    return steps.astype(np.float32) @ cells.T.astype(np.float32) + edge[:, None]


def read(upper: np.ndarray, vectors: np.ndarray, query: np.ndarray, ids: np.ndarray, k: int, floor: float = -np.inf) -> np.ndarray:
    """Ids and scores of the best ``k`` vectors that score ``floor`` or more.

    Reads exact vectors from the highest upper bound down, until none left can reach the k-th score.
    """
    left = np.flatnonzero((upper > -np.inf) & (upper >= floor - 0.5))
    rows, scores, size = left[:0], np.zeros(0), k
    while len(left):
        order = np.argpartition(-upper[left], min(size, len(left)) - 1)
        rows, left = np.concatenate([rows, left[order[:size]]]), left[order[size:]]
        scores = np.concatenate([scores, vectors[rows[len(scores) :]] @ query])
        if len(rows) >= k:
            floor = max(floor, np.partition(scores, len(scores) - k)[len(scores) - k])
        left, size = left[upper[left] >= floor - 0.5], 2 * size
    rows, scores = rows[scores >= floor], scores[scores >= floor].astype(np.int64)
    order = np.lexsort([ids[rows], -scores])[:k]
    return np.column_stack([ids[rows][order], scores[order]])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and integer vectors as doubles, which multiply faster and are exact up to 53 bits."""
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)
