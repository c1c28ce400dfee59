"""The prefix tree of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from immoflow.llm import jobs
from immoflow.llm.conversation_trie import find_close, prefix_trie, turn_lists

SCHEMA = "conv_id long, turn long, role string, text string, marks string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, dict]:
    """The nodes of {id: turns} by (smallest id, depth)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    nodes = {}
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        nodes[min(ids), len(path)] = {
            "parent_conv_id": min(members[path[:-1]]) if path else None, "n_convs": len(ids),
            "n_children": sum(len(p) == len(path) + 1 for p in below), "n_leaves": sum(p not in inner for p in below),
            "saved": sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            "ends_sha256": hashlib.sha256(ends.encode()).hexdigest()}
    return nodes


def turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(c, n, role, text, "x", None) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats with few different turns, so that many beginnings are shared."""
    draw = random.Random(5)
    made = {i: [("user" if n % 2 == 0 else "assistant", draw.choice(["a", "bé", "", "long " * 40]))
                for n in range(draw.randint(1, 5))] for i in range(120)}
    made |= {i: made[7] for i in range(200, 260)}  # many copies of one
    made[300] = [("user", str(n)) for n in range(300)]  # a long one
    return made


@pytest.mark.parametrize("shard_turns", [1 << 20, 40])
def test_nodes(spark, conversations, shard_turns):
    rows = spark.createDataFrame(turn_rows(conversations), SCHEMA).repartition(7)
    found = prefix_trie(turn_lists(rows), shard_turns).nodes.collect()
    expected = plain_tree(conversations)
    assert len(found) == len(expected)
    for row in found:
        node = expected[row.conv_id, row.depth]
        assert {k: row[k] for k in node if k != "ends_sha256"} == {k: v for k, v in node.items() if k != "ends_sha256"}


def test_find_close():
    draw = random.Random(2)
    for size in (1, 5, 300, 5_000):
        bits, excess = [], 0
        while len(bits) < 2 * size:
            up = excess == 0 or (draw.random() < 0.6 and excess < 2 * size - len(bits))
            bits.append(int(up))
            excess += 1 if up else -1
        stack, close = [], {}
        for place, bit in enumerate(bits):
            if bit:
                stack.append(place)
            else:
                close[stack.pop()] = place
        opens = np.array(sorted(close))
        assert find_close(np.array(bits, np.uint8), opens).tolist() == [close[i] for i in opens]


def test_job_rebuilds_branches(spark, tmp_path, conversations):
    made = {i: turns for i, turns in conversations.items() if i != 5}  # 6 to 9 branch off a missing one
    rows = turn_rows(made)
    rows += [(400, None, None, None, "", ""), (400, 3, "user", "late", "", ""), (400, 3, "user", "late", "", "")]
    made[400] = [("", ""), ("user", "late"), ("user", "late")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    branches = {}
    for c, turns in made.items():
        shared = zlib.crc32(str(c).encode()) % 9
        branches[c] = made.get(c - c % 5, [])[:shared] + turns[shared:]
    assert any(not turns for turns in branches.values())
    found = jobs.conversation_prefixes(spark, str(tmp_path)).collect()
    expected = plain_tree(branches)
    assert len(found) == len(expected)
    for row in found:
        node = expected[row.conv_id, row.depth]
        assert {**node, "saved_tokens": node["saved"]} == {
            **{k: row[k] for k in node if k != "saved"}, "saved": row.saved_tokens, "saved_tokens": row.saved_tokens}


def test_no_conversations(spark):
    trie = prefix_trie(turn_lists(spark.createDataFrame([], SCHEMA)))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []
