import random
import re

from tabrisk.llm.quality import quality_verdicts, repeated_words

RNG = random.Random(4)
PROSE = "the boat was on the river and they had to wait for it with their bags as is usual at this hour of the day by".split()


def prose(words):
    return " ".join(RNG.choice(PROSE) + RNG.choice(["", "", " x" + str(RNG.random())[2:4] + "y", "."]) for _ in range(words))


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(covered),
    )


def test_repeated_runs_equal_a_plain_count():
    for size in range(0, 60, 3):
        for kinds in (1, 2, 3):
            words = [RNG.choice("abc"[:kinds]) for _ in range(size)]
            assert repeated_words([w.encode() for w in words]) == slow_counts(" ".join(words))[4]


def test_verdicts(spark):
    texts = [prose(120) for _ in range(60)]
    rows = [(i, t, "en", 1) for i, t in enumerate(texts)]
    odd = [
        None, "", "too short", "same line\nsame line\n \n \nsame line " + prose(60), "spam ham " * 200,
        " ".join(w + "%%%$$$###" for w in prose(80).split()),
        " ".join("qzkvw" + str(i) for i in range(100)), prose(90).upper() + " é　ß 😀", prose(30_000),
    ]
    rows += [(100 + i, t, None if i % 2 else "en", 2) for i, t in enumerate(odd)] + [(None, texts[0], "en", 3)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept int")
    got = quality_verdicts(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for doc, text, *_ in rows:
        r = by_id[doc]
        if text is None or len(text) < 20_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert all(by_id[i].kept for i in range(60) if not by_id[i].base_failed)
    assert [by_id[100 + i].kept for i in (0, 1, 2, 4, 5, 6, 7)] == [False] * 7
    assert by_id[103].kept


def test_without_rows_or_languages(spark):
    docs = spark.createDataFrame([(1, prose(50), None)], "doc_id long, text string, lang string")
    assert quality_verdicts(docs).first().kept
    assert quality_verdicts(docs.limit(0)).count() == 0
