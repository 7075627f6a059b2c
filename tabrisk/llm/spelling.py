"""Spelling variants: words that differ by one letter, tied to their usual form.

Words are compared in blocks of padded code-point matrices, once aligned to the left and once
to the right. The letters that two words share at the start and at the end then come from whole
columns at a time. If they reach the longer word's length less one, a single letter was
inserted, deleted or replaced.

Only words that can be that close share a block. A third of the longer word holds the edit, so
the two agree in all the rest of it. Each word therefore goes to the blocks of its letters
without each third, as the longer and as the shorter one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

# Letters A to Z, and those from U+00C0 to U+00FF.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
# Different words whose counts a task adds up before it hands them on.
HELD_WORDS = 500_000
# Words of a block that meet in one task; larger blocks are cut into tiles, which meet in pairs.
TILE = 2_000
# Pairs of words whose letters are compared at once.
PAIRS = 200_000


def letters_of(text: str | None) -> list[str]:
    """The words of a text, with A to Z as small letters."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower().decode("utf-8"))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each word over all texts: columns word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                held.update(letters_of(value.as_py()))
                if len(held) >= HELD_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word with the blocks it belongs to: word, n, size (of the longer word), start, block."""
    size = F.length("word")
    longer = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"))
    third = F.ceil(F.col("size") / 3).cast("int")
    cut = longer.select("*", third.alias("third"), F.explode(F.array(F.lit(0), third, 2 * third)).alias("start")).where("start < size")
    # The shorter word lacks one letter of the third, the longer one the whole third.
    tail = F.greatest(F.lit(0), F.col("size") - F.col("start") - F.col("third"))
    rest = F.xxhash64("size", "start", F.expr("left(word, start)"), F.when(tail > 0, F.right("word", tail)).otherwise(F.lit("")))
    return cut.select("word", "n", "size", "start", rest.alias("block"))


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the words, aligned to the left and to the right, and their lengths."""
    width = max(map(len, words)) + 1
    left = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width)
    right = np.array([w[::-1] for w in words], f"U{width}").view(np.uint32).reshape(-1, width)
    return left, right, np.fromiter(map(len, words), np.int64, len(words))


def near_pairs(words: list[str], first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For pairs of positions: whether the words differ by one letter, and the place where they do."""
    left, right, size = _matrices(words)
    longer = np.maximum(size[first], size[second])
    # The padding after two words of one length is equal, so a shared start may not pass their end.
    start = np.minimum((left[first] != left[second]).argmax(1), longer)
    end = (right[first] != right[second]).argmax(1)
    return (start + end >= longer - 1) & (np.abs(size[first] - size[second]) <= 1), start


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all words of each place; rows come sorted by place. Both directions are returned."""

    def near(table: pa.Table) -> Iterator[pa.RecordBatch]:
        words, counts = table["word"].to_pylist(), table["n"].to_numpy()
        places, tiles = table["place"].to_numpy(), table["tile"].to_numpy()
        crossing, size, start = table["crossing"].to_numpy(), table["size"].to_numpy(), table["start"].to_numpy()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        held, waiting = [], 0

        def compared() -> pa.RecordBatch:
            first, second = np.concatenate(held, axis=1)
            close, at = near_pairs(words, first, second)
            # A pair may share several blocks: it counts where the edit lies in the missing third.
            third = -(-size[first] // 3)
            close &= (np.maximum(lengths[first], lengths[second]) == size[first]) & (at // third * third == start[first])
            a, b = np.concatenate([first[close], second[close]]), np.concatenate([second[close], first[close]])
            names = pa.array(words, pa.string())
            return pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), pa.array(counts[b])], ["word", "other", "other_n"])

        for step in range(1, len(words)):
            first = np.flatnonzero(places[:-step] == places[step:])
            if not len(first):
                break
            first = first[~crossing[first] | (tiles[first] != tiles[first + step])]
            held.append(np.stack([first, first + step]))
            waiting += len(first)
            if waiting >= PAIRS:
                yield compared()
                held, waiting = [], 0
        if waiting:
            yield compared()

    kept: list[pa.RecordBatch] = []
    for batch in batches:
        places = batch.column("place").to_numpy()
        if kept and kept[-1].column("place")[-1].as_py() != places[0]:
            yield from near(pa.Table.from_batches(kept))
            kept = []
        cut = int(np.searchsorted(places, places[-1]))
        if cut:
            yield from near(pa.Table.from_batches([*kept, batch.slice(0, cut)]))
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield from near(pa.Table.from_batches(kept))


def single_edits(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (columns word, n) that differ by one letter.

    Columns word, other, other_n; each pair comes in both directions. A word has a bounded
    number of such neighbours, since letters and places are bounded. A block with more than
    `TILE` words is cut into tiles by hash, and each pair of tiles is compared in a place of
    its own.
    """
    blocks = saved(_blocks(words))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("word"), tiles).cast("int")
    placed = (
        blocks.join(sizes, "block").select("*", own.alias("tile"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("with"))
        .withColumn("place", F.xxhash64("block", F.least("tile", "with"), F.greatest("tile", "with")))
        .withColumn("crossing", F.col("tile") != F.col("with"))
    )
    return placed.repartition("place").sortWithinPartitions("place").select(
        "place", "tile", "crossing", "word", "n", "size", "start"
    ).mapInArrow(_compare_tiles, "word string, other string, other_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """For each word with a form the end of its chain of forms: word, root.

    Each round doubles the length of the chain that is followed, so a few rounds do.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved(steps.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Words of all texts with their usual form: word, form, root, n, n_near, form_n.

    Words are runs of letters with at least `min_length` letters and `min_count` occurrences.
    `form` is the most frequent word that differs by one letter (of equally frequent ones the
    first in code-point order), if it is at least `ratio` times as frequent; `root` is where
    the chain of forms ends. `n_near` counts all words that differ by one letter. Words without
    a form have null there and are their own root. Null texts have no words, repeated rows count
    again, other columns are not read. An empty table gives no rows.
    """
    words = saved(word_counts(docs, text).where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = single_edits(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = saved(
        words.join(near, "word", "left").select(
            "word", F.when(frequent, F.col("best.other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
