import random
import zlib

import numpy as np

from tabrisk.llm.language import _start, document_languages, gradients, train

WORDS = {
    "aa": "zuk zarn wokk zel krazz wuzk".split(),
    "bb": "mila lomi amolia nolima ilam".split(),
    "cc": "čeřý žlůď šíp ůří ďáčěk".split(),
}


def text(name, rng, words=40):
    return " ".join(rng.choice(WORDS[name]) for _ in range(words))


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(1)
    w = {k: v.astype(np.float64) for k, v in _start(3, rng).items()}
    data, answers = rng.integers(0, 256, (7, 4)), np.array([0, 1, 2, 1])
    _, grads = gradients(w, data, answers)
    for name in w:
        row = int(data[3, 2]) if name[0] == "x" else 0
        place = (row, 1) if w[name].ndim == 2 else (1,)
        losses = []
        for step in (1e-2, -1e-2):
            moved = {k: v.copy() for k, v in w.items()}
            moved[name][place] += step
            losses.append(gradients(moved, data, answers)[0])
        assert abs((losses[0] - losses[1]) / 2e-2 - grads[name][place]) < 1e-4, name


def test_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, text("aa bb cc".split()[i % 3], rng), "aa bb cc".split()[i % 3], 0.5) for i in range(240)]
    rows += [(900, None, "aa", 0.1), (901, "", "aa", 0.1), (902, "12 34 ...", "bb", 0.1), (903, text("bb", rng, 40_000), None, 0.1)]
    rows += [(None, text("cc", rng), "aa", 0.1)] * 2 + [(904, text("aa", rng).upper(), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = document_languages(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    for r in got:
        assert r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
    by_id = {r.doc_id: r.lang_pred for r in got}
    assert all(by_id[i] == rows[i][2] for i in range(240))
    assert [by_id[i] for i in (900, 901, 902, 903, 904, None)] == ["und", "und", "und", "bb", "aa", "cc"]


def test_few_languages_and_no_rows(spark):
    assert train([], []).predict(["word"]) == [("und", 0.0)]
    assert train(["word"], ["aa"]).predict(["word", None]) == [("aa", 1.0), ("und", 0.0)]
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert document_languages(docs).count() == 0


def test_segments_give_the_same_in_any_company():
    rng = random.Random(5)
    model = train([text(n, rng) for n in WORDS for _ in range(20)], [n for n in WORDS for _ in range(20)])
    texts = [text(n, rng, k) for n in WORDS for k in (1, 3, 30, 200)]
    alone = [model.predict([t])[0] for t in texts]
    together = model.predict(texts)
    assert [a[0] for a in alone] == [b[0] for b in together]
    assert np.allclose([a[1] for a in alone], [b[1] for b in together], atol=1e-4)
