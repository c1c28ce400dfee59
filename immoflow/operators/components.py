"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node hands its larger
neighbours, then its smaller ones, to the smallest node it knows. The graph
shrinks to stars around the smallest node of each component, in a number of
rounds that grows with the logarithm of the longest chain. Each round is
written out, so its lineage ends there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.sources.scratch import materialize


def _attach(edges: DataFrame) -> DataFrame:
    """``edges`` (node, other) as links from each other node to the smallest
    node among ``node`` and all of its others."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return edges.join(least, "node").select(
        "node", "other", F.least("node", "least").alias("root"))


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """(node, root) for every node with an edge to another one; ``root`` is the
    smallest node of its component, which has a row of its own.

    ``edges`` has two columns of one orderable type, in any order and with
    repeats; edges with a NULL end or from a node to itself are ignored.
    """
    first, second = edges.columns
    stars = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).distinct()
    stars = materialize(stars, f"{work_dir}/edges")
    seen, turn = None, 0
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(
            F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen, turn = state, turn + 1
        both = stars.unionByName(stars.select(F.col("other").alias("node"),
                                              F.col("node").alias("other")))
        large = _attach(both).where("other > node").select(
            F.col("other").alias("node"), F.col("root").alias("other")).distinct()
        small = _attach(large)
        small = small.select(F.col("other").alias("node"), F.col("root").alias("other")).unionByName(
            small.select("node", F.col("root").alias("other")))
        stars = materialize(small.where("node != other").distinct(), f"{work_dir}/round_{turn}")
    roots = stars.select(F.col("other").alias("node")).distinct()
    return stars.select("node", F.col("other").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
