"""Connected components of very large graphs by alternating star contractions.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every round joins
each edge with one minimum per node, so no node's neighbours are ever gathered in one
task, however many it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmetrics.llm.tables import rewritten, stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats, self-links and nulls
    don't matter. Returns ``node`` and ``component``, the smallest node reachable. Nodes
    without a link to another node are not listed. No links give no rows.
    """
    # Sorted, so that chains of nearby nodes, as in conversations, shrink before the first round.
    edges = rewritten(links.select("a", "b").where("a != b").sort("a", "b").mapInArrow(_forests, "node long, parent long").distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges))
    return edges.select("node", F.col("parent").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hangs each node's larger neighbours on the smallest of its neighbours."""
    both = edges.select(F.col("parent").alias("hub"), F.col("node").alias("near")).union(edges.select("node", "parent"))
    least = stored(both.groupBy("hub").agg(F.least("hub", F.min("near")).alias("least")))
    return stored(edges.join(least, edges["parent"] == least["hub"]).select("node", F.col("least").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hangs each node and its other parents on its smallest parent."""
    least = stored(edges.groupBy(F.col("node").alias("hub")).agg(F.min("parent").alias("least")))
    joined = edges.join(least, edges["node"] == least["hub"])
    moved = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(F.col("parent"))
    return rewritten(joined.select(moved.alias("node"), F.col("least").alias("parent")).distinct())


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch's links as (node, smallest node of its group): fewer edges, same components."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        edges = [(x, root(x)) for x in list(parent)]
        edges = [e for e in edges if e[0] != e[1]]
        yield pa.record_batch({"node": pa.array([e[0] for e in edges], pa.int64()), "parent": pa.array([e[1] for e in edges], pa.int64())})
