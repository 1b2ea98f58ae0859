"""The conversation trie against one built directly."""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter

import numpy as np
import pytest

from connscope.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows: list[tuple], more: list[int] = []) -> Counter:
    talks: dict[int, list] = {conv: [] for conv in more}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return Counter((
        min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node)).encode()).hexdigest(),
    ) for node, convs in members.items())


def conversations() -> list[tuple]:
    """Made-up turns: a few first ones that many share, copies, and one conversation that outgrows any task."""
    chance = np.random.default_rng(5)
    rows = []
    for conv in range(-5, 120):
        rows += [(conv, turn, ("user", "assistant")[turn % 2], "é" * int(chance.integers(1, 3)))
                 for turn in range(int(chance.integers(0, 7)))]
    rows += [(conv, turn, "user", f"copy {turn}") for conv in range(200, 260) for turn in range(4)]
    rows += [(300, turn, "user", f"long {turn % 7}") for turn in range(700)]
    rows += [(301, turn, "user", f"long {turn % 7}") for turn in range(650)]
    return rows + [(400, None, None, "x"), (400, 0, "user", None), (400, 1, "", ""), (None, 1, "user", "no id"),
                   (401, None, "", "x"), (402, 5, "a\nb", "c"), (403, 5, "a", "b\nc"), (404, 1, "u", "t"), (404, 1, "u", "t")]


@pytest.mark.parametrize("partitions, queued", [(3, 500_000), (40, 4)])
def test_equals_a_trie_built_directly(spark, partitions, queued):
    rows = conversations()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA)
        more = spark.createDataFrame([(-77,), (500,), (1,)], "conv_id long")
        found = Counter(map(tuple, trie.prefix_trie(turns, more, queued=queued).collect()))
        assert found == expected(rows, [-77, 500, 1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_small_tables(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    one = trie.prefix_trie(spark.createDataFrame([(7, 0, "user", "hello", "x", 3)], SCHEMA))
    assert Counter(map(tuple, one.collect())) == expected([(7, 0, "user", "hello")])


def test_the_queue_keeps_its_order_while_it_spills():
    chance = np.random.default_rng(2)
    queue, plain = trie.SpillingQueue(room=10), []
    for _ in range(5000):
        if plain and chance.random() < 0.45:
            assert queue.first() == plain[0]
            assert queue.pop() == heapq.heappop(plain)
        else:
            item = (int(chance.integers(0, 50)), bytes([int(chance.integers(0, 9))]))
            queue.push(item)
            heapq.heappush(plain, item)
        assert len(queue.heap) <= 10
    assert [queue.pop() for _ in range(len(plain))] == sorted(plain) and queue.first() is None
