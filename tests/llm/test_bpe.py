import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tabrisk.llm.bpe import TokenAutomaton, load_automaton, token_digests, tokenize

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")

TEXTS = [
    None,
    "",
    "   \n",
    "Hello, World! It's 2024 and they'll re-run the tests…",
    "ΑΣ Σίσυφος İstanbul ß é é ﬁ",
    "one<|endoftext|>two <|startoftext|>",
    "<|endoftext",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
    "日本語 😀😀 ​ x\x00y",
    "the " * 20_000 + "z" * 5_000,
]


@pytest.fixture(scope="module")
def pair():
    return load_automaton(PATH), Tokenizer.from_file(PATH)


def test_same_tokens_as_the_library(pair):
    ours, theirs = pair
    rng = random.Random(2)
    letters = "abcdefghiklmnoprstuvwy eeaatt'.,!0159éüñßΣ\n<>"
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(4000)]
    for text in texts:
        want = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == want, text[:80]
        assert ours.decode(want) == theirs.decode(want, skip_special_tokens=False)


def test_only_the_right_segmentation_has_all_arcs():
    # A made-up merge list over three letters, compared with merging step by step.
    merges = [["a", "b"], ["b", "a"], ["a", "a"], ["ab", "a"], ["aa", "b"], ["c", "ab"], ["ba", "ba"], ["cab", "a"]]
    symbols = ["a", "b", "c", *(a + b for a, b in merges)]
    spec = {
        "model": {"vocab": {t: i for i, t in enumerate(symbols)}, "merges": merges},
        "added_tokens": [],
        "pre_tokenizer": {"pretokenizers": [{"type": "Split", "pattern": {"Regex": "[abc]+"}}]},
    }
    automaton = TokenAutomaton(json.loads(json.dumps(spec)))

    def merged(word):
        parts = list(word)
        for a, b in merges:
            at = 0
            while at < len(parts) - 1:
                if parts[at : at + 2] == [a, b]:
                    parts[at : at + 2] = [a + b]
                at += 1
        return [symbols.index(p) for p in parts]

    for size in range(1, 9):
        for number in range(3**size):
            word = "".join("abc"[number // 3**k % 3] for k in range(size))
            assert automaton.encode_word(word) == merged(word), word


def test_table_of_texts(spark, pair):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a b", "y")] * 2, "doc_id long, text string, ids string")
    rows = token_digests(docs, PATH).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        ids = pair[1].encode((TEXTS[r.doc_id] if r.doc_id is not None else "a b") or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(pair[1].decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert tokenize(docs.limit(0), PATH).count() == 0
