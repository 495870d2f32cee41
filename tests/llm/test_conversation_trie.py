"""The conversation trie and list ranking against plain recursion."""

from __future__ import annotations

import collections
import random

import pytest

from eventlens.llm import conversation_trie, list_ranking

SCHEMA = "conv_id long, turn long, role string, text string, position string"


def made_up_turns():
    """Made-up chats: many share their first turns, some are equal, one is very long,
    turns may lack a number, role or text, and rows repeat."""
    rng = random.Random(3)
    rows = []
    for conv in range(150):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv * 7, turn, "ab"[turn % 2], rng.choice(["hi", "hello there"]) if turn < 4 else str(conv), "x"))
    rows += [(5, t, "a", "hi", "x") for t in range(9000)]
    rows += [(6, None, None, None, "x"), (6, None, None, None, "x"), (6, 0, "a", "", "x"), (8, 0, "", None, "x")]
    return rows


def expected_nodes(conversations):
    """All nodes by walking every conversation: {(conv_id, depth): row}."""
    members = collections.defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[hash(tuple(turns[:depth])), depth].append((conv, turns[depth - 1] if depth else None))
    name = {key: min(m)[0] for key, m in members.items()}
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    above = {}
    for (key, depth), m in members.items():
        if depth:
            above[key, depth] = (hash(tuple(conversations[name[key, depth]][:depth - 1])), depth - 1)
            children[above[key, depth]] += 1
    for key in sorted(members, key=lambda k: -k[1]):
        leaves[key] += not children[key]
        if key in above:
            saved[key] += (len(members[key]) - 1) * len(members[key][0][1][1])
            leaves[above[key]] += leaves[key]
            saved[above[key]] += saved[key]
    return {(name[k], k[1], name[above[k]] if k in above else None, len(members[k]), children[k], leaves[k], saved[k])
            for k in members}


@pytest.mark.parametrize("few_runs", [20, 1 << 14])
def test_nodes_of_all_conversations(spark, scratch, few_runs):
    rows = made_up_turns()
    conversations = collections.defaultdict(list)
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        conversations[conv].append((role or "", text or ""))
    turns = conversation_trie.number_turns(spark.createDataFrame(rows, SCHEMA).repartition(5), f"{scratch}/turns")
    conversations[900_000] = []                           # known, but without turns
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    trie = conversation_trie.prefix_trie(turns, everyone, few_runs)
    assert {tuple(r) for r in trie.nodes.collect()} == expected_nodes(conversations)
    ends = {r.member: (r.conv_id, r.depth) for r in trie.ends.collect()}
    smallest = {}
    for conv in sorted(conversations):
        smallest.setdefault(tuple(conversations[conv]), min(
            c for c, t in conversations.items() if t[:len(conversations[conv])] == conversations[conv]))
    assert ends == {c: (smallest[tuple(t)], len(t)) for c, t in conversations.items()}


def test_no_conversations(spark, scratch):
    turns = conversation_trie.number_turns(spark.createDataFrame([], SCHEMA), f"{scratch}/turns")
    trie = conversation_trie.prefix_trie(turns)
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


def test_running_sums_of_several_lists(spark, scratch):
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 3000)
    lists = [ids[:1], ids[1:900], ids[900:]]
    values = {i: rng.randint(-5, 5) for i in ids}
    rows = [(i, j, values[i]) for part in lists for i, j in zip(part, [*part[1:], -1])]
    rng.shuffle(rows)
    links = spark.createDataFrame(rows, "id long, following long, v long").repartition(4)
    found = dict(map(tuple, list_ranking.running_sums(links, ["v"], scratch, few_runs=50).collect()))
    expected = {}
    for part in lists:
        total = 0
        for i in part:
            expected[i], total = total, total + values[i]
    assert found == expected
