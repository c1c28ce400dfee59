"""A prefix tree over conversations, to see what sharing their beginnings saves.

Conversations are sorted by their turns and cut into shards, so those of one
subtree lie side by side. Each shard writes its part of the tree as balanced
parentheses in depth-first order. The excess of opening over closing ones, with
minima of its blocks, tells where a node's subtree ends; sums up to there then
give every node's conversations, leaves and savings. Only the paths of a shard's
first and last conversation, its spines, can go on in other shards. They are put
together in a second, much smaller tree of the same kind.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immoflow.llm.task_memory import give_back
from immoflow.session import run_folder
from immoflow.sources.scratch import materialize

MARK_CHARS = 20  # of each turn's digest: 120 bits
TIE_CHARS = 64
SHARD_TURNS = 1 << 20
BLOCK = 64
QUERIES = 1 << 14
ROWS = 1 << 15

NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("path", pa.string())]
PLACE = [("shard", pa.int64()), ("side", pa.int64())]
# What a shard knows of the nodes of a spine, root first.
SPINE = [("marks", pa.string()), ("sizes", pa.list_(pa.int64())), ("convs", pa.list_(pa.int64())),
         ("least", pa.list_(pa.int64())), ("children", pa.list_(pa.int64())), ("leaves", pa.list_(pa.int64())),
         ("spared", pa.list_(pa.int64())), ("paths", pa.list_(pa.string()))]
PIECES = pa.schema(NODE + PLACE + SPINE)
MERGED = pa.schema([*NODE, *PLACE, ("least", pa.list_(pa.int64()))])


class PrefixTrie(NamedTuple):
    """``nodes``: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved, path (NULL where no conversation ends). ``ends``: conv_id and the path
    it ends at."""

    nodes: DataFrame
    ends: DataFrame


def turn_lists(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation as the list of its turns' digests and
    text sizes in bytes.

    Turns are ordered by ``turn``, NULL first; equal ones by role and the
    beginning of the text. A NULL role or text counts as empty. Other columns
    are ignored; repeated rows are turns of their own; no rows give no lists.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.base64(F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("begin"),
                    F.substring(digest, 1, MARK_CHARS).alias("mark"), F.octet_length(text).cast("long").alias("size"))
    return conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["mark"].alias("mark"), t["size"].alias("size"))).alias("turns"))


def find_close(bits: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis is closed: the first later place with less
    excess than at its own, sought through minima of blocks of blocks."""
    levels = [np.cumsum(2 * bits.astype(np.int32) - 1, dtype=np.int32)]
    wanted = levels[0][opens] - 1
    while True:
        blocks = -(-len(levels[-1]) // BLOCK)
        padded = np.full(blocks * BLOCK, np.iinfo(np.int32).max, np.int32)
        padded[:len(levels[-1])] = levels[-1]
        levels[-1] = padded.reshape(blocks, BLOCK)
        if blocks == 1:
            break
        levels.append(levels[-1].min(axis=1))
    close, column = np.empty(len(opens), np.int64), np.arange(BLOCK)
    for begin in range(0, len(opens), QUERIES):
        part = slice(begin, begin + QUERIES)
        target, at = wanted[part], opens[part] + 1
        height, todo = np.zeros(len(at), np.int64), np.arange(len(at))
        for level, minima in enumerate(levels):
            block, after = np.divmod(at[todo], BLOCK)
            # Past the last block there is nothing on this level.
            inside = np.minimum(block, len(minima) - 1)
            fits = (minima[inside] <= target[todo, None]) & (column >= after[:, None]) & (block == inside)[:, None]
            found = fits.any(axis=1)
            at[todo] = np.where(found, block * BLOCK + fits.argmax(axis=1), block + 1)
            height[todo[found]] = level
            todo = todo[~found]
            if not len(todo):
                break
        for level in range(len(levels) - 1, 0, -1):
            down = np.flatnonzero(height >= level)
            fits = levels[level - 1][at[down]] <= target[down, None]
            at[down] = at[down] * BLOCK + fits.argmax(axis=1)
        close[part] = at
    return close


class Parentheses:
    """A tree built from paths in sorted order. Each node has values of its own,
    which ``totals`` adds up over subtrees."""

    def __init__(self) -> None:
        self.bits = bytearray()
        self.depth, self.parent, self.size, self.convs, self.least, self.children, self.leaves, self.spared = (
            array("q") for _ in range(8))
        self.paths: list[str | None] = []
        self.open: list[int] = []  # the nodes of the latest path, root first
        self.marks: str | None = None

    def walk(self, marks: str, sizes: list[int]) -> list[int]:
        """The nodes of a path, new ones added; ``sizes`` has those of its turns."""
        if marks == self.marks:
            return self.open
        shared = 0
        if self.marks is None:
            self._add(0)
        else:
            end = min(len(marks), len(self.marks))
            while shared < end and marks[shared:shared + MARK_CHARS] == self.marks[shared:shared + MARK_CHARS]:
                shared += MARK_CHARS
        shared //= MARK_CHARS
        self.bits += bytes(len(self.open) - shared - 1)
        del self.open[shared + 1:]
        for size in sizes[shared:]:
            self._add(size)
        self.marks = marks
        return self.open

    def _add(self, size: int) -> None:
        self.bits.append(1)
        self.depth.append(len(self.open))
        self.parent.append(self.open[-1] if self.open else -1)
        self.size.append(size)
        self.least.append(np.iinfo(np.int64).max)
        for values in (self.convs, self.children, self.leaves, self.spared):
            values.append(0)
        self.open.append(len(self.paths))
        self.paths.append(None)

    def totals(self, spine: np.ndarray) -> dict[str, np.ndarray]:
        """The values of every node's subtree. ``spine`` lists nodes whose own
        share of leaves and savings isn't known yet and is left out."""
        bits = np.frombuffer(self.bits + bytes(len(self.open)), np.uint8)
        opens = np.flatnonzero(bits)
        end = np.cumsum(bits, dtype=np.int64)[find_close(bits, opens)]
        parent, depth = np.frombuffer(self.parent, np.int64), np.frombuffer(self.depth, np.int64)

        def below(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[end] - sums[:-1]

        own = np.frombuffer(self.children, np.int64)
        leaf = (bits[opens + 1] == 0) & (own == 0)
        convs = below(np.frombuffer(self.convs, np.int64))
        spared = (convs - 1) * np.frombuffer(self.size, np.int64)
        leaf[spine], spared[spine] = False, 0
        least = np.array(self.least)
        by_depth = np.argsort(depth, kind="stable")
        bounds = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
        for level in range(depth.max(), 0, -1):
            nodes = by_depth[bounds[level]:bounds[level + 1]]
            np.minimum.at(least, parent[nodes], least[nodes])
        return {"convs": convs, "least": least, "children": own + np.bincount(parent[1:], minlength=len(own)),
                "leaves": below(np.frombuffer(self.leaves, np.int64) + leaf),
                "spared": below(np.frombuffer(self.spared, np.int64) + spared)}

    def rows(self, total: dict[str, np.ndarray], nodes: np.ndarray) -> dict:
        """The columns of NODE for some nodes."""
        parent = np.frombuffer(self.parent, np.int64)[nodes]
        return {"conv_id": total["least"][nodes], "depth": np.frombuffer(self.depth, np.int64)[nodes],
                "parent_conv_id": pa.array(total["least"][parent], mask=parent < 0),
                "n_convs": total["convs"][nodes], "n_children": total["children"][nodes],
                "n_leaves": total["leaves"][nodes], "saved": total["spared"][nodes],
                "path": [self.paths[i] for i in nodes.tolist()]}


def path_name(marks: str) -> str:
    return hashlib.md5(marks.encode()).hexdigest()


def _batches(columns: dict, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of ``schema``; columns that aren't given are NULL."""
    size = len(next(iter(columns.values())))
    for at in range(0, size, ROWS):
        n = min(ROWS, size - at)
        yield pa.RecordBatch.from_arrays([
            pa.array(columns[f.name][at:at + n], f.type) if f.name in columns else pa.nulls(n, f.type)
            for f in schema], schema=schema)


def shard_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard of sorted (conv_id, marks, sizes), and its spines."""
    tree, first = Parentheses(), None
    for batch in batches:
        for conv_id, marks, sizes in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            node = tree.walk(marks, sizes)[-1]
            tree.convs[node] += 1
            if tree.paths[node] is None:
                tree.paths[node], tree.least[node] = path_name(marks), conv_id
            first = first or (marks, list(tree.open))
    if first is None:
        return
    shard = TaskContext.get().partitionId()
    spines = [first] if tree.open == first[1] else [first, (tree.marks, list(tree.open))]
    side = np.full(len(tree.paths), -1)
    for number, (_, nodes) in reversed(list(enumerate(spines))):
        side[nodes] = number
    spine = np.flatnonzero(side >= 0)
    total = tree.totals(spine)
    parent = np.frombuffer(tree.parent, np.int64)

    inner = np.flatnonzero(side < 0)
    above = side[parent[inner]]
    rows = tree.rows(total, inner)
    rows["parent_conv_id"] = pa.array(total["least"][parent[inner]], mask=above >= 0)
    yield from _batches(rows | {"shard": np.full(len(inner), shard), "side": pa.array(above, mask=above < 0)}, PIECES)

    # Leave to each spine node only what hangs on no other spine node.
    size, below = np.frombuffer(tree.size, np.int64), spine[parent[spine] >= 0]
    for name in ("convs", "leaves", "spared"):
        values = total[name].copy()
        np.subtract.at(values, parent[below], total[name][below])
        total[name] = values
    np.subtract.at(total["children"], parent[below], 1)
    for number, (marks, nodes) in enumerate(spines):
        # A node on both spines counts on the first.
        new = side[nodes] == number
        yield from _batches({
            "shard": [shard], "side": [number], "marks": [marks], "sizes": [size[nodes[1:]]],
            "least": [total["least"][nodes]], "paths": [[tree.paths[i] for i in nodes]],
            **{name: [np.where(new, total[name][nodes], 0)] for name in ("convs", "children", "leaves", "spared")},
        }, PIECES)
    del tree, total, rows
    give_back()


def merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on the sorted spines of all shards, and for each spine the
    smallest conversation of its nodes."""
    tree, spines = Parentheses(), []
    for batch in batches:
        for row in batch.to_pylist():
            nodes = list(tree.walk(row["marks"], row["sizes"]))
            spines.append((row["shard"], row["side"], nodes))
            for i, node in enumerate(nodes):
                tree.convs[node] += row["convs"][i]
                tree.children[node] += row["children"][i]
                tree.leaves[node] += row["leaves"][i]
                tree.spared[node] += row["spared"][i]
                tree.least[node] = min(tree.least[node], row["least"][i])
                tree.paths[node] = tree.paths[node] or row["paths"][i]
    if not spines:
        return
    total = tree.totals(np.empty(0, np.int64))
    yield from _batches(tree.rows(total, np.arange(len(tree.paths))), MERGED)
    for shard, side, nodes in spines:
        yield from _batches({"shard": [shard], "side": [side], "least": [total["least"][nodes]]}, MERGED)


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.string(): "string"}
    return ", ".join(f"{f.name} " + (f"array<{kinds[f.type.value_type]}>" if pa.types.is_list(f.type) else kinds[f.type])
                     for f in schema)


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """The prefix tree of (conv_id, turns), as ``turn_lists`` returns them.

    Every distinct sequence of first turns is a node, the empty one the root. A
    node is named by ``conv_id``, the smallest of the conversations that begin
    with it, and its ``depth``. ``n_convs`` counts those conversations,
    ``n_leaves`` the nodes without children in its subtree, itself included, and
    ``saved`` the bytes of text that the subtree spares by keeping each node
    once. A conversation without turns belongs to the root alone. Conversation
    ids are unique; no conversations give no nodes.

    A shard holds about ``shard_turns`` turns, copies of one conversation are
    spread over shards, and the second tree holds two conversations a shard.
    """
    folder = run_folder(conversations.sparkSession, "conversation_trie")
    paths = materialize(conversations.select(
        F.col("conv_id").cast("long"), F.array_join(F.transform("turns", lambda t: t["mark"]), "").alias("marks"),
        F.transform("turns", lambda t: t["size"].cast("long")).alias("sizes")), f"{folder}/paths")
    turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    order = ["marks", "conv_id"]
    pieces = materialize(
        paths.repartitionByRange(-(-turns // shard_turns) or 1, *order).sortWithinPartitions(*order)
        .select("conv_id", "marks", "sizes").mapInArrow(shard_pieces, _ddl(PIECES)), f"{folder}/pieces")
    spines = pieces.where("marks is not null").select("shard", "side", *(name for name, _ in SPINE))
    merged = materialize(spines.repartition(1).sortWithinPartitions("shard", "side")
                         .mapInArrow(merge_spines, _ddl(MERGED)), f"{folder}/merged")
    columns = [name for name, _ in NODE]
    inner = pieces.where("marks is null")
    # A group of this join is at most one shard.
    hung = inner.where("side is not null").drop("parent_conv_id", "least").join(
        merged.where("side is not null").select("shard", "side", "least"), ["shard", "side"]
    ).withColumn("parent_conv_id", F.element_at("least", F.col("depth").cast("int")))
    nodes = inner.where("side is null").select(columns).unionByName(hung.select(columns)) \
        .unionByName(merged.where("side is null").select(columns))
    return PrefixTrie(nodes, paths.select("conv_id", F.md5("marks").alias("path")))


def id_list_digests(members: DataFrame) -> DataFrame:
    """(path, sha256): the SHA-256 digest of each path's ids, ascending and
    joined by commas.

    Such a digest can only be taken in order, so one task reads all ids of a
    path, sorted by Spark and one batch at a time."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
            done: dict[str, list] = {"path": [], "sha256": []}
            begin = 0
            while begin < len(paths):
                end = begin + 1
                while end < len(paths) and paths[end] == paths[begin]:
                    end += 1
                listed = ",".join(map(str, ids[begin:end])).encode()
                if paths[begin] == path:
                    state.update(b"," + listed)
                else:
                    if path is not None:
                        done["path"].append(path)
                        done["sha256"].append(state.hexdigest())
                    path, state = paths[begin], hashlib.sha256(listed)
                begin = end
            yield pa.RecordBatch.from_pydict(done, schema=result)
        if path is not None:
            yield pa.RecordBatch.from_pydict({"path": [path], "sha256": [state.hexdigest()]}, schema=result)

    result = pa.schema([("path", pa.string()), ("sha256", pa.string())])
    return members.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id") \
        .mapInArrow(digest, "path string, sha256 string")
