"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards once, and each shard builds one ball tree: every node
knows the centre and the radius of its vectors, which bound the inner product
of any of them with a query. A query visits the nodes in the order of that
bound and stops when none can beat its k-th best score so far. Queries first
search one shard; the k-th score found there is shared with the searches of all
other shards, which start from it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

SHARD_ROWS = 16_384
LEAF_ROWS = 128
ORDER = ["length", "shard", "asks"]
HITS = "query_id long, vec_id long, score long"


class BallTree:
    """Balls over integer vectors, split at the median of the widest direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self._build(np.arange(len(ids)), leaf_rows)
        self.centre_matrix, self.radius_array = np.array(self.centres), np.array(self.radii)

    def _build(self, rows: np.ndarray, leaf_rows: int) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        node = len(self.centres)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((points - centre) ** 2).sum(axis=1).max())))
        self.below.append(None)
        self.rows.append(rows)
        spread = points.max(axis=0) - points.min(axis=0)
        if len(rows) > leaf_rows and spread.max() > 0:
            order = np.argsort(points[:, spread.argmax()], kind="stable")
            half = len(rows) // 2
            self.below[node] = (self._build(rows[order[:half]], leaf_rows),
                                self._build(rows[order[half:]], leaf_rows))
        return node

    def search(self, query: np.ndarray, own_id: int, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` best (score, id) of at least ``floor``, ties to the smaller id."""
        # Sums of integers this small are exact; the margin covers the roots.
        bounds = self.centre_matrix @ query + self.radius_array * np.sqrt(query @ query)
        bounds += 1e-6 * (1 + np.abs(bounds))
        best: list[tuple[float, int]] = []  # a heap of (score, -id), the worst first
        todo = [(-bounds[0], 0)]
        while todo:
            bound, node = heapq.heappop(todo)
            if -bound < floor:
                break
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(todo, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            ids = self.ids[rows]
            fits = np.flatnonzero((scores >= floor) & (ids != own_id))
            for score, row in zip(scores[fits].tolist(), ids[fits].tolist(), strict=True):
                if len(best) < k:
                    heapq.heappush(best, (score, -row))
                elif (score, -row) > best[0]:
                    heapq.heapreplace(best, (score, -row))
            if len(best) == k:
                floor = max(floor, best[0][0])
        return [(int(score), -row) for score, row in best]


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The rows of a sorted batch by (length, shard, asks)."""
    keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ORDER], axis=1)
    cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
    for begin, end in zip(cuts, cuts[1:], strict=False):
        if end > begin:
            yield tuple(keys[begin].tolist()), batch.slice(begin, end - begin)


def _search_shards(k: int):
    """Build the tree of each shard from its vectors, which come first, and pass
    all its queries through it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, vectors, tree = None, [], [], None
        for batch in batches:
            for (length, shard, asks), rows in _stretches(batch):
                if (length, shard) != current:
                    current, ids, vectors, tree = (length, shard), [], [], None
                matrix = rows.column("vec").flatten().to_numpy().reshape(len(rows), length)
                if not asks:
                    ids.append(rows.column("vec_id").to_numpy())
                    vectors.append(matrix)
                    continue
                if not ids:
                    continue
                tree = tree or BallTree(np.concatenate(ids), np.concatenate(vectors))
                hits = []
                for own_id, vec, floor in zip(rows.column("vec_id").to_pylist(), matrix.astype(np.float64),
                                              rows.column("floor").to_pylist(), strict=True):
                    hits += [(own_id, row, score) for score, row in
                             tree.search(vec, own_id, k, -np.inf if floor is None else float(floor))]
                yield pa.RecordBatch.from_arrays(
                    list(np.array(hits, np.int64).reshape(-1, 3).T.copy()), names=["query_id", "vec_id", "score"])

    return search


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables have (vec_id, vec), ``vec`` an array of whole numbers without
    NULLs. Returns query_id, rank from 1, vec_id, score; ties go to the smaller
    vec_id, a row never finds itself, and fewer rows than ``k`` are all
    returned. Only vectors of one length are compared. Ids are unique and not
    NULL.

    A task holds one shard's vectors, and queries a batch at a time.
    """
    folder = run_folder(vectors.sparkSession, "top_k")
    size = F.size("vec").alias("length")
    vectors = materialize(vectors.select("vec_id", "vec", size), f"{folder}/vectors")
    queries = materialize(queries.select("vec_id", "vec", size), f"{folder}/queries")
    shards = -(-vectors.count() // shard_rows) or 1
    dealt = vectors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("long").alias("shard"),
                           F.lit(False).alias("asks"), F.lit(None).cast("long").alias("floor"))

    def search(asked: DataFrame) -> DataFrame:
        rows = dealt.unionByName(asked.withColumn("asks", F.lit(True)))
        return rows.repartition("length", "shard").sortWithinPartitions(*ORDER).mapInArrow(_search_shards(k), HITS)

    # Every query begins in one shard; the others start from the k-th score there.
    home = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("long")
    first = materialize(search(queries.select("*", home.alias("shard"), F.lit(None).cast("long").alias("floor"))),
                        f"{folder}/first")
    if shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    floors = _best(first, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    rest = queries.join(floors, "vec_id", "left").select("*", home.alias("home"), every).where("shard != home").drop("home")
    return _best(first.unionByName(search(rest)), k).select("query_id", "rank", "vec_id", "score")
