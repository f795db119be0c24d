"""Connected components of a graph that is held in a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.sources.storage import materialise, scratch_path

#: Links that a task joins into groups before it passes them on.
LINKS_AT_ONCE = 200_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a task by links from each node to its smallest root."""
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[node] != root:
            parent[node], node = root, parent[node]
        return root

    def result():
        nodes = [x for x in parent if find(x) != x]
        return pa.RecordBatch.from_arrays(
            [pa.array([find(x) for x in nodes], pa.int64()), pa.array(nodes, pa.int64())], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        if len(parent) >= LINKS_AT_ONCE:
            yield result()
            parent.clear()
    yield result()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach.

    Takes links `a`, `b` (long) and returns `doc`, `group` for every node that
    has a link to another node.  Union-find within each task first thins the
    links out; then every node in turn points its neighbours to the smallest
    one, until each node points straight to the smallest node of its component.
    """
    spark = links.sparkSession
    edges = links.where("a != b").mapInArrow(_union_find, "a long, b long").distinct()
    edges = materialise(edges, scratch_path(spark, "components"))
    before = None
    while True:
        # Larger neighbours of a node move to the smallest in its neighbourhood,
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("low").alias("a"), "b").distinct())
        # then the smaller ones and the node itself.
        least = edges.groupBy("b").agg(F.min("a").alias("low"))
        moved = edges.join(least, "b")
        edges = (moved.select(F.col("low").alias("a"), "b")
                 .unionByName(moved.select(F.col("low").alias("a"), F.col("a").alias("b")))
                 .where("a != b").distinct())
        edges = materialise(edges, scratch_path(spark, "components"))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("doc"), F.col("a").alias("group"))
        before = state
