"""Quality rules for documents: repetition counts, and distance from how a language looks.

Every document gets a histogram of character classes and one of common words. The documents of
a language together give its reference histograms. A document is kept if some language's
references are close to it in both, by Jensen-Shannon distance; too short a document has no
meaningful histogram of words, and is judged by its characters alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

# The twenty most frequent function words of English, German, French and Spanish.
COMMON_WORDS = tuple(
    dict.fromkeys(
        "the of and to in is that it for was on are as with his they be at this from "
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
        "de la le et les des en un du une que est pour qui dans par sur au plus pas "
        "de la que el en y a los del se las por un para con no una su al es".split()
    )
)
CLASSES = ("small", "capital", "digit", "space", "sentence mark", "symbol", "beyond ASCII")
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.32
MIN_WORDS_FOR_HISTOGRAM = 50

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SPACES = b" \t\n\r\x0b\x0c"


def _class_of(byte: int) -> int:
    char = chr(byte)
    if byte >= 128:
        return 6
    if char.islower():
        return 0
    if char.isupper():
        return 1
    if char.isdigit():
        return 2
    if byte in _SPACES:
        return 3
    return 4 if char in ".,;:!?'\"()-" else 5


_CLASS_OF = np.array([_class_of(b) for b in range(256)])
_SYMBOLS = np.array([b in b"#*$%&|<>" for b in range(256)])
_PLACE = {w: i for i, w in enumerate(COMMON_WORDS)}


def repeated_words(words: list[bytes]) -> int:
    """Words inside runs of eight that occur at least twice in the text, the first one included."""
    if len(words) <= WINDOW:
        return 0
    names: dict[bytes, int] = {}
    ids = np.array([names.setdefault(w, len(names)) for w in words])
    # Equal runs get equal numbers: first of two words, then of four, then of eight.
    for span in (1, 2, 4):
        ids = ids[:-span] * (ids.max() + 1) + ids[span:]
        ids = np.unique(ids, return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, int, int, int, int, list[int], list[int]]:
    """Words, characters in them, symbols, repeated lines, repeated words, and both histograms."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    # Continuation bytes belong to the character before them.
    spaces = int(bytes_seen[list(_SPACES)].sum())
    characters = len(data) - int(bytes_seen[128:192].sum())
    lines = [line for line in data.split(b"\n") if line.split()]
    bytes_seen[128:192] = 0
    classes = np.bincount(_CLASS_OF, weights=bytes_seen, minlength=len(CLASSES)).astype(int)
    common = [0] * (len(COMMON_WORDS) + 1)
    for word in (text or "").lower().split():
        common[_PLACE.get(word.strip(".,;:!?'\"()"), -1)] += 1
    return (
        len(words), characters - spaces, int(bytes_seen[_SYMBOLS].sum()), len(lines) - len(set(lines)),
        repeated_words(words), classes.tolist(), common,
    )


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<int>, common array<int>"


def measures_column(text: Column) -> Column:
    @F.pandas_udf(MEASURES)
    def run(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in batch], columns=[c.split()[0] for c in MEASURES.split(", ")])

    return run(text)


def distances(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of each row of counts from a reference."""
    p = counts / np.maximum(1, counts.sum(1, keepdims=True))
    q = reference / max(1, reference.sum())
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        ratio = np.divide(a, middle, out=np.ones_like(middle), where=(a > 0) & (middle > 0))
        return (a * np.log2(ratio)).sum(1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def language_references(measured: DataFrame, language: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Summed histograms of all documents of each language: character classes, common words.

    Each task adds up its own documents first; a row for each language and bin is what remains.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("language"):
                both = np.concatenate([np.stack(rows["classes"]).sum(0), np.stack(rows["common"]).sum(0)])
                yield pd.DataFrame({"language": name, "bin": np.arange(len(both)), "n": both})

    rows = (
        measured.where(F.col(language).isNotNull())
        .select(F.col(language).alias("language"), "classes", "common")
        .mapInPandas(sums, "language string, bin int, n long")
        .groupBy("language", "bin")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    out: dict[str, np.ndarray] = {}
    for r in rows:
        out.setdefault(r.language, np.zeros(len(CLASSES) + len(COMMON_WORDS) + 1))[r.bin] = r.n
    return {k: (v[: len(CLASSES)], v[len(CLASSES) :]) for k, v in out.items()}


def quality_verdicts(docs: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang") -> DataFrame:
    """Counts, distances and verdict for every document.

    `base_failed` marks texts under 20 words or with over 30 % of their words repeated in runs.
    `kept` is false for these, and for texts too far from every language. Null and empty texts
    fail. A null language only means that the document adds nothing to the references; without
    any reference no document is too far. Repeated rows stay repeated.
    """
    found = docs.select(F.col(key), F.col(language), measures_column(F.col(text)).alias("m"))
    measured = saved(found.select(key, language, "m.*"))
    references = list(language_references(measured, language).values())

    @F.pandas_udf("character_distance double, word_distance double, close boolean")
    def compare(classes: pd.Series, common: pd.Series) -> pd.DataFrame:
        if not references or not len(classes):
            return pd.DataFrame({"character_distance": 0.0, "word_distance": 0.0, "close": True}, index=classes.index)
        characters, words = np.stack(classes), np.stack(common)
        by_character = np.stack([distances(characters, r[0]) for r in references])
        by_word = np.stack([distances(words, r[1]) for r in references])
        by_word[:, words.sum(1) < MIN_WORDS_FOR_HISTOGRAM] = 0
        near = np.argmin(by_character / MAX_CHARACTER_DISTANCE + by_word / MAX_WORD_DISTANCE, axis=0)
        rows = np.arange(len(near))
        close = ((by_character <= MAX_CHARACTER_DISTANCE) & (by_word <= MAX_WORD_DISTANCE)).any(0)
        return pd.DataFrame(
            {"character_distance": by_character[near, rows], "word_distance": by_word[near, rows], "close": close},
            index=classes.index,
        )

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counts = [key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*counts, failed.alias("base_failed"), compare("classes", "common").alias("d")).select(
        *counts, "base_failed", (~F.col("base_failed") & F.col("d.close")).alias("kept"), "d.character_distance", "d.word_distance"
    )
