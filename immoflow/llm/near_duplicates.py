"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; similar texts differ in few of them. Fingerprints
are cut into pieces, one more piece pair than bits may differ, so two near ones
always agree on at least two pieces. Those that agree form a shard, and each
shard is searched with a BK-tree, whose children are keyed by their distance to
the parent: only edges within the radius are followed. A shard's tree stays
with its task; the trees of all documents are never gathered. Each shard only
tells which fingerprints belong together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immoflow.llm.task_memory import give_back
from immoflow.operators.components import connected_components
from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats counted, as a signed integer.

    Words are split at ASCII white space, A-Z in lower case. Fewer words than a
    shingle holds make one shingle; no words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, count // 65536 + 1):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        found = pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
        give_back()
        return found

    return hashed(text)


class BkTree:
    """Fingerprints of one shard, and which of them are linked to each other."""

    def __init__(self, radius: int) -> None:
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        self.groups = 0

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _near(self, value: int) -> set[int]:
        """One member of every group that has a fingerprint within the radius."""
        found: set[int] = set()
        todo = [0] if self.values else []
        while todo and len(found) < self.groups:
            node = todo.pop()
            apart = (value ^ self.values[node]).bit_count()
            if apart <= self.radius:
                found.add(self._root(node))
            todo += [child for edge, child in self.children[node].items()
                     if apart - self.radius <= edge <= apart + self.radius]
        return found

    def add(self, value: int) -> list[int]:
        """Add a fingerprint; returns one member of each group that it joins."""
        near = self._near(value)
        at, node = len(self.values), 0
        while at:
            apart = (value ^ self.values[node]).bit_count()
            if (below := self.children[node].setdefault(apart, at)) == at:
                break
            node = below
        self.values.append(value)
        self.children.append({})
        self.parent.append(at)
        for root in near:
            self.parent[root] = at
        self.groups += 1 - len(near)
        return [self.values[root] for root in near]


def _shard_links(radius: int):
    """Links within each shard, for batches of (shard, print) sorted by shard."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, current = BkTree(radius), None
        for batch in batches:
            shards = batch.column(0).to_numpy()
            prints = batch.column(1).to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]][:len(shards)])
            links: list[tuple[int, int]] = []
            for begin, end in zip(starts, np.r_[starts[1:], len(shards)], strict=True):
                if shards[begin] != current:
                    tree, current = BkTree(radius), shards[begin]
                for value in prints[begin:end].tolist():
                    links += [(value, other) for other in tree.add(value)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["print", "other"])

    return search


def _shards(value: Column, max_distance: int) -> Column:
    """Keys of the shards a fingerprint belongs to: one for each two pieces."""
    cuts = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    pieces = [(F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low)
              for low, high in zip(cuts, cuts[1:], strict=False)]
    return F.array(*[
        F.shiftleft(F.shiftleft(F.lit(number).cast("long"), a[1]).bitwiseOR(a[0]), b[1]).bitwiseOR(b[0])
        for number, (a, b) in enumerate(combinations(pieces, 2))
    ])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: doc_id, print, component_id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Texts
    without words (NULL, empty) have fingerprint 0 and are linked like any
    other. Repeated rows get the same result; other columns are ignored; an
    empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "near_duplicates")
    marked = materialize(docs.select(
        F.col(id_col).alias("doc_id"), fingerprints(F.col(text_col), shingle_words).alias("print"),
    ), f"{folder}/prints")
    distinct = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    shards = distinct.select(F.explode(_shards(F.col("print"), max_distance)).alias("shard"), "print")
    links = shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _shard_links(max_distance), "print long, other long")
    members = connected_components(links, f"{folder}/links").withColumnRenamed("node", "print")
    grouped = distinct.join(members, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = materialize(grouped.join(least, "root").select("print", "component_id"),
                             f"{folder}/components")
    return marked.join(components, "print").select("doc_id", "print", "component_id")
