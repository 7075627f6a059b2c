import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tabrisk.llm import simhash
from tabrisk.llm.components import component_roots
from tabrisk.llm.simhash import (
    fingerprint,
    fingerprint_components,
    fingerprint_links,
    keep_one_per_group,
    near_duplicates,
)


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    if not words:
        return 0
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64(" ".join(r).encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(values, max_bits):
    """Smallest member reachable from each value, by comparing all pairs."""
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and low[b] < low[a]:
                    low[a] = low[b]
                    changed = True
    return low


def family(rng, centre, count, flips):
    return {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, flips))) for _ in range(count)}


def as_long(v):
    return v - (1 << 64) if v >> 63 else v


def test_fingerprints_equal_a_bit_by_bit_count():
    texts = [None, "", " \n\t", "One", "one two", "a b c", "A  b\nC d", "x y z " * 50, "é Ü   ß  q", "b a " * 4]
    for text in texts:
        assert fingerprint(text) == slow_fingerprint(text), text


def test_long_text_is_hashed_whole():
    text = " ".join(str(i * i % 9973) for i in range(70_000))
    assert fingerprint(text) == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("limit", [2048, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, max_bits, limit):
    monkeypatch.setattr(simhash, "NODE_ROWS", limit)
    rng = random.Random(max_bits)
    values = {0, 1, (1 << 64) - 1, 1 << 63, 3 << 62}
    for _ in range(12):
        values |= family(rng, rng.getrandbits(64), 12, 3)
    df = spark.createDataFrame([(as_long(v),) for v in values], "a long")
    links = fingerprint_links(df, max_bits)
    found = {r.node: r.root for r in component_roots(links).collect()}
    want = slow_groups(sorted(values), max_bits)
    same = {}
    for v in values:
        same.setdefault(want[v], set()).add(found.get(as_long(v), as_long(v)))
    assert all(len(roots) == 1 for roots in same.values())
    assert len({next(iter(r)) for r in same.values()}) == len(same)


def test_trie_walk_finds_every_close_pair():
    rng = random.Random(5)
    values = np.array(sorted(family(rng, rng.getrandbits(43), 300, 4) | {rng.getrandbits(43) for _ in range(200)}), np.uint64)
    values &= np.uint64((1 << 43) - 1)
    values = np.unique(values)
    left, right = simhash.trie_pairs(values, np.array([0]), 21, 2)
    got = {(min(a, b), max(a, b)) for a, b in zip(left.tolist(), right.tolist())}
    v = values.tolist()
    assert got == {(i, j) for i in range(len(v)) for j in range(i + 1, len(v)) if (v[i] ^ v[j]).bit_count() <= 2}
    assert len(got) == len(left)


def test_many_fingerprints_below_one_node(spark):
    rng = random.Random(8)
    top = rng.getrandbits(24) << 40
    spread = {top | rng.getrandbits(40) for _ in range(3000)}
    dense = family(rng, top | rng.getrandbits(40), 2500, 5)
    values = np.array(sorted(spread | dense), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    label = simhash.spanning_links(len(values), *np.nonzero(near))
    df = spark.createDataFrame([(as_long(v),) for v in values.tolist()], "a long")
    found = {r.node: r.root for r in component_roots(fingerprint_links(df)).collect()}
    roots = [found.get(as_long(v), as_long(v)) for v in values.tolist()]
    assert len(set(zip(roots, label.tolist()))) == len(set(roots)) == len(set(label.tolist()))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 420)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(chain + star + [(5, 5)], "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(300, 420)}


ROWS = [
    (4, "one two three four", "x"),
    (2, "One two  three FOUR", "y"),
    (2, "One two  three FOUR", "y"),
    (9, None, "x"),
    (8, "", None),
    (None, "one two three four", "z"),
    (None, "nothing else is like this text here", "z"),
    (5, "an entirely different sentence about rivers and boats", "q"),
]


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, simhash string")
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id) == [(2, 2), (2, 2), (4, 2), (5, 5), (8, 8), (9, 8)]
    assert sorted(str(r.component_id) for r in rows if r.doc_id is None) == ["2", "None"]
    out = fingerprint_components(docs).where("doc_id = 8").first()
    assert out.fingerprint == "0" * 16


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, simhash string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "5", "8", "None"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprint_components(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0


def test_given_documents_match_all_pairs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_components(docs).collect()}
    prints = {r.doc_id: slow_fingerprint(r.text) for r in docs.select("doc_id", F.col("text")).collect()}
    roots = slow_groups(sorted(set(prints.values())), 2)
    first = {}
    for doc, value in sorted(prints.items()):
        first.setdefault(roots[value], doc)
    assert got == {doc: (f"{v:016x}", first[roots[v]]) for doc, v in prints.items()}
