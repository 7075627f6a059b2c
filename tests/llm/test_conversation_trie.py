import hashlib
import random

import pytest

from tabrisk.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def slow_trie(conversations):
    """All nodes from sequences of turns, by comparing beginnings."""
    nodes = {}
    for turns in conversations.values():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])] = None
    for node in nodes:
        members = [c for c, turns in conversations.items() if tuple(turns[: len(node)]) == node]
        nodes[node] = (min(members), len(members), [c for c in members if len(conversations[c]) == len(node)])
    out = []
    for node, (first, count, ends) in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in nodes if len(n) == len(node) + 1 and n[:-1] == node]
        leaves = sum(1 for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in nodes))
        tokens = sum((nodes[n][1] - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends))).encode()).hexdigest()
        out.append((first, len(node), nodes[node[:-1]][0] if node else None, count, len(children), leaves, tokens, digest))
    return sorted(out, key=str)


def trie(spark, conversations, **options):
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), members, **options).collect()), key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats that branch off each other, two silent ones among them."""
    rng = random.Random(2)
    out = {5: [], 6: []}
    for c in range(7, 90):
        start = out[rng.choice(list(out))]
        own = [(rng.choice(["user", "assistant"]), " ".join(rng.choices("abc", k=rng.randint(0, 3)))) for _ in range(rng.randint(0, 4))]
        out[c] = start[: rng.randint(0, len(start))] + own
    out[90] = [("user", "long")] * 40
    out[91] = [("user", "long")] * 39 + [("user", "end")]
    return out


@pytest.mark.parametrize("band", [None, 1, 3])
def test_nodes_equal_a_comparison_of_beginnings(spark, conversations, band):
    assert trie(spark, conversations, band=band) == slow_trie(conversations)


def test_role_and_text_are_kept_apart(spark):
    assert len(trie(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_odd_rows(spark):
    rows = [(None, 1, "user", "x"), (3, None, "user", "x"), (3, 1, None, None), (3, 1, None, None), (4, 2, "user", "x")]
    turns = spark.createDataFrame([(*r, 9, "clash") for r in rows], SCHEMA + ", depth int, part string")
    got = {r["depth"]: r for r in prefix_trie(turns).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert (got[0]["n_convs"], got[1]["n_convs"], got[2]["n_convs"], got[3]["conv_id"]) == (3, 3, 1, 3)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
