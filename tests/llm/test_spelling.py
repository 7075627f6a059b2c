import random
from collections import Counter

import pytest

from tabrisk.llm import spelling
from tabrisk.llm.spelling import letters_of, near_pairs, spelling_variants

import numpy as np


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b, by trying all of them."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def slow_variants(texts):
    counts = Counter(w for t in texts for w in letters_of(t))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 5 * words[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    """Made-up words with misspelled ones among them, in texts of any length."""
    rng = random.Random(3)
    letters = "aabcdeé"
    words = ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(150)]
    bag = []
    for w in words:
        n = rng.choice([5, 30, 200])
        bag += [w] * n
        for _ in range(6):
            at = rng.randrange(len(w))
            typo = rng.choice([w[:at] + w[at + 1 :], w[:at] + rng.choice(letters) + w[at + 1 :], w[:at] + rng.choice(letters) + w[at:]])
            bag += [typo] * rng.choice([1, 5, 6, 31])
    rng.shuffle(bag)
    out = [None, "", "123 --- 4"]
    while bag:
        size = rng.choice([1, 3, 50, 2000])
        out.append(rng.choice([" ", "-", "\n7"]).join(bag[:size]))
        bag = bag[size:]
    return out


def variants(spark, texts):
    rows = spelling_variants(spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")).collect()
    assert len({r["word"] for r in rows}) == len(rows)
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_variants_equal_a_comparison_of_all_words(spark, texts):
    want = slow_variants(texts)
    assert sum(v[0] is not None for v in want.values()) > 50
    assert variants(spark, texts) == want


def test_large_blocks_are_compared_in_tiles(spark, texts, monkeypatch):
    monkeypatch.setattr(spelling, "TILE", 3)
    monkeypatch.setattr(spelling, "PAIRS", 10)
    monkeypatch.setattr(spelling, "HELD_WORDS", 20)
    assert variants(spark, texts) == slow_variants(texts)


def test_near_pairs_at_every_place():
    words = ["abcdef", "abcdeg", "bbcdef", "abdef", "abcdeff", "xabcdef", "abcdxx", "aabcdef", "fedcba", "aaaaaa", "aaaaaaa", "aaaaaaaa"]
    first, second = np.triu_indices(len(words), 1)
    close, _ = near_pairs(words, first, second)
    assert close.tolist() == [one_edit(words[a], words[b]) for a, b in zip(first, second)]


def test_only_plain_capitals_are_lowered():
    assert letters_of("ÀB-c×d÷É") == ["Àb", "c×d÷É"]


def test_chains_of_forms(spark):
    counts = {"colour": 700, "colours": 130, "coloures": 25, "colouress": 5}
    got = variants(spark, [" ".join([w] * n) for w, n in counts.items()])
    assert {w: (v[0], v[1]) for w, v in got.items()} == {
        "colour": (None, "colour"), "colours": ("colour", "colour"), "coloures": ("colours", "colour"), "colouress": ("coloures", "colour"),
    }


def test_no_words(spark):
    assert variants(spark, []) == {} and variants(spark, [None, "a b"]) == {}
