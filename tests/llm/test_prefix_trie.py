"""The prefix trie against a dictionary of all beginnings of all conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from pregao.llm import prefix_trie


def nodes_by_force(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    leaves, saved, out = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        own = members[start]
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        saved[start] = sum(saved[c] for c in children[start]) + (len(own) - 1) * (len(start[-1][1].encode()) if start else 0)
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(start))
        out.append((min(own), len(start), min(members[start[:-1]]) if start else None, len(own), len(children[start]),
                    leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def case(spark):
    """Made-up chats: few different turns, so that many begin alike; copies, a long chat, a very long text, none at all."""
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "so", "x" * 9]))
    conversations = {i: tuple(turn() for _ in range(rng.randrange(7))) for i in range(-20, 300)}
    conversations |= {i: conversations[5] for i in range(400, 440)}
    long = tuple(turn() for _ in range(500))
    conversations |= {500: long, 501: long[:333], 502: long[:333] + (("user", "y" * 500_000),), 503: (("a:", "b"),), 504: (("a", ":b"),)}
    rows = [(c, None if t == 0 else t, r or None, x or None, 1) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", 1)], "conv_id long, turn long, role string, text string, depth int")
    return conversations, table.repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


@pytest.mark.parametrize("size", [200_000, 40, 1])
def test_equals_all_beginnings(case, monkeypatch, size):
    conversations, turns, ids = case
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", size)
    found = sorted(map(tuple, prefix_trie.prefix_trie(turns, ids).collect()), key=lambda r: r[:2])
    assert found == nodes_by_force(conversations)


def test_without_turns(case):
    _, turns, ids = case
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    rows = prefix_trie.prefix_trie(turns.limit(0), ids.where("conv_id in (3, 4)")).collect()
    assert [tuple(r) for r in rows] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
