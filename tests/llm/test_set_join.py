import random

import pytest

from tabrisk.llm import set_join
from tabrisk.llm.set_join import similar_documents, word_runs


def slow_groups(docs, percent=85):
    """Smallest key reachable from each text by comparing all pairs of sets."""

    def runs(text):
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = lowered.split()
        return {" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {k: runs(t) for k, t in docs}
    low = {k: k for k in sets}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return {k: (len(sets[k]), low[k], low[k] == k) for k in sets}


def edited(rng, words, edits):
    out = list(words)
    for at in rng.sample(range(len(out)), edits):
        out[at] = f"new{rng.randrange(10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts: families of edited copies, texts that share a passage, and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [None, "", "  \n", "one", "ONE", "one two", "a b c", "A b\tC", "a b c d"]
    for family in range(40):
        base = rng.choices(vocabulary, k=rng.randint(20, 150))
        texts += [edited(rng, base, rng.randint(0, max(1, len(base) // 25))) for _ in range(rng.choice([1, 2, 2, 5, 40]))]
    texts += [passage + " " + " ".join(rng.choices(vocabulary, k=60)) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def groups(spark, docs):
    rows = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}


def test_groups_equal_a_comparison_of_all_pairs(spark, corpus):
    assert groups(spark, corpus) == slow_groups(corpus)


def test_large_nodes_branch_and_large_clusters_take_several_rounds(spark, corpus, monkeypatch):
    monkeypatch.setattr(set_join, "SMALL_NODE", 8)
    monkeypatch.setattr(set_join, "BLOCK", 4)
    monkeypatch.setattr(set_join, "LEVELS", 4)
    assert groups(spark, corpus) == slow_groups(corpus)


def test_long_text_is_compared_whole(spark):
    words = [str(i * i % 99_991) for i in range(60_000)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:-5_000])), (3, " ".join(words[:40_000]))]
    assert {k: v[1] for k, v in groups(spark, docs).items()} == {1: 1, 2: 1, 3: 3}


def test_repeated_keys_null_keys_and_clashing_columns(spark):
    rows = [(None, "x y z", "p"), (7, "x y z", "q"), (7, "x y z", "q"), (8, None, "r"), (None, "k l m n", "s"), (7, "k l m n o p q r", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, same string")
    got = sorted(similar_documents(docs).collect(), key=str)
    assert sorted((str(r[0]), r[1], str(r[2]), r[3]) for r in got) == sorted(
        [("None", 1, "7", False), ("7", 1, "7", True), ("7", 1, "7", True), ("8", 0, "8", True), ("None", 2, "None", True), ("7", 6, "7", True)]
    )


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_are_distinct():
    assert len(word_runs("a b a b a b")) == 2
