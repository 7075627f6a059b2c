"""Near-duplicate documents by SimHash, with a binary-trie self-join of the fingerprints.

Each text becomes a 64-bit fingerprint. Equal fingerprints are counted once; the distinct ones
form a binary trie, and two of them are linked if few of their bits differ. The join walks
pairs of trie nodes together from the top, adds up the bits in which their paths differ and
drops a pair as soon as the sum passes the limit.

To share this work among tasks the bits are cut into one block more than the limit. Two
fingerprints within the limit agree in at least one whole block, so there is one trie for each
block, which has that block's bits on top, and tasks get whole subtrees below them. Where many
fingerprints lie below one node, it is split into the pairs of its descendants that are still
within the limit, and tasks get those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import component_roots, saved

BITS = 64
SEED = 42
# A pair of trie nodes with more fingerprints than this is split into pairs this many bits further down.
NODE_ROWS = 2048
SPLIT_BITS = 4
# Fingerprints held by a task at a time, and possible pairs below the subtrees walked together.
WALK_ROWS = 100_000
WALK_PAIRS = 1_000_000


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text over its runs of `words` words, as an unsigned integer.

    Letters A to Z count as small ones and words end at ASCII white space. A shorter text is
    one run; a text without words, or null, has fingerprint zero. A bit is set if it is set in
    more than half of the runs' hashes, repeated runs included.
    """
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    run = min(words, len(parts))
    starts, ends = starts[: len(parts) - run + 1].tolist(), ends[run - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), 65_536):
        spans = zip(starts[at : at + 65_536], ends[at : at + 65_536])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = (2 * counts > len(starts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """The fingerprint of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return run(text)


def trie_pairs(
    values: np.ndarray, starts: np.ndarray, top: int, max_bits: int, second: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of fingerprints within `max_bits` below the same subtree.

    `starts` are the positions where the subtrees begin. Each holds distinct unsigned
    fingerprints in order, whose `top` leading bits are equal. Where `second` is not the start,
    the subtree is a pair of nodes, the second of which begins there, and only pairs between
    the two are returned.
    """
    ends = np.append(starts[1:], len(values))
    second = starts if second is None else second
    kept = ends - starts > 1
    # A row is a pair of nodes: the ranges of values below each, and the bits that differ so far.
    first_end = np.where(second == starts, ends, second)
    pairs = np.stack([starts[kept], first_end[kept], second[kept], ends[kept], np.zeros(kept.sum(), np.int64)])
    found: list[np.ndarray] = []
    for bit in range(BITS - top - 1, -1, -1):
        if not pairs.shape[1]:
            break
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        a0, a2, b0, b2, differ = pairs
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        same = a0 == b0
        cross = ~same
        pairs = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, differ]),
                np.stack([a1, a2, b1, b2, differ]),
                np.stack([a0, a1, b1, b2, differ + 1]),
                np.stack([a1, a2, b0, b1, differ + 1])[:, cross],
            ],
            axis=1,
        )
        a0, a2, b0, b2, differ = pairs
        alive = (a2 > a0) & (b2 > b0) & (differ <= max_bits) & ((a0 != b0) | (a2 - a0 > 1))
        pairs = pairs[:, alive]
        # Two single fingerprints need no further walk: count all their differing bits at once.
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = pairs[0][single], pairs[2][single]
        near = np.bitwise_count(values[left] ^ values[right]) <= max_bits
        found.append(np.stack([left[near], right[near]]))
        pairs = pairs[:, ~single]
    out = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return out[0], out[1]


def spanning_links(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `count` positions the smallest one connected to it by the given pairs."""
    label = np.arange(count)
    while len(left):
        a, b = label[left], label[right]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        open_pairs = label[left] != label[right]
        left, right = left[open_pairs], right[open_pairs]
    return label


def _blocks(max_bits: int) -> list[tuple[int, int]]:
    """First bit (from the top) and width of each block."""
    edges = [BITS * k // (max_bits + 1) for k in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _turned(col: Column, by: int) -> Column:
    """The fingerprint with its leading `by` bits moved to the end."""
    return col if by == 0 else F.shiftleft(col, by).bitwiseOR(F.shiftrightunsigned(col, BITS - by))


def _walk_nodes(max_bits: int):
    """A function over Arrow batches of pairs of trie nodes, sorted by pair and fingerprint: links a, b.

    The columns are block, depth, low, diff and turned, as in `_split`.
    """
    first = np.array([f for f, _ in _blocks(max_bits)])
    top = min(width for _, width in _blocks(max_bits))

    def links(rows: np.ndarray) -> pa.RecordBatch:
        values = rows[4].view(np.uint64)
        begins = np.concatenate(([True], (rows[:4, 1:] != rows[:4, :-1]).any(axis=0)))
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(values))
        # The second node of a pair begins where the path to the fingerprint changes.
        path = values >> (BITS - rows[1]).astype(np.uint64)
        second = starts.copy()
        second[rows[3][starts] != 0] = np.flatnonzero(~begins & np.concatenate(([False], path[1:] != path[:-1])))
        share = np.cumsum((ends - starts) ** 2) // (2 * WALK_PAIRS)
        label = np.arange(len(values))
        for part in np.unique(share):
            own = share == part
            low, high = starts[own][0], ends[own][-1]
            left, right = trie_pairs(values[low:high], starts[own] - low, top, max_bits, second[own] - low)
            label[low:high] = low + spanning_links(high - low, left, right)
        turned = first[rows[0]].astype(np.uint64)
        back = (values >> turned) | (values << ((np.uint64(BITS) - turned) % np.uint64(BITS)))
        moved = np.flatnonzero(label != np.arange(len(values)))
        out = [back[moved].view(np.int64), back[label[moved]].view(np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in out], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for batch in batches:
            held = np.concatenate((held, np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])), axis=1)
            if held.shape[1] >= WALK_ROWS:
                # The last pair of nodes may go on in the next batch.
                cut = int(np.argmax((held[:4] == held[:4, -1:]).all(axis=0)))
                if cut:
                    yield links(held[:, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    return run


def _split(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of trie nodes `SPLIT_BITS` further down, for each fingerprint below a pair.

    `turned` is the fingerprint with its block on top, `depth` the length of both nodes' paths,
    `diff` the bits in which the paths differ (0 if both are the same node) and `low` the smaller
    path. Pairs whose paths differ in more than `max_bits` are dropped.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in range(1 << SPLIT_BITS) if m.bit_count() <= max_bits])
    step = F.least(F.lit(SPLIT_BITS), BITS - F.col("depth"))
    below = nodes.select("block", "turned", "depth", "diff", step.alias("step"), F.explode(masks).alias("mask")).where(
        (F.bit_count("diff") + F.bit_count("mask") <= max_bits) & (F.call_function("shiftright", F.col("mask"), F.col("step")) == 0)
    )
    diff = F.call_function("shiftleft", F.col("diff"), F.col("step")).bitwiseOR(F.col("mask"))
    return _with_low(below.select("block", "turned", (F.col("depth") + F.col("step")).alias("depth"), diff.alias("diff")))


def _path() -> Column:
    return F.call_function("shiftrightunsigned", F.col("turned"), BITS - F.col("depth"))


def _with_low(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("low", F.least(_path(), _path().bitwiseXOR(F.col("diff"))))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all distinct fingerprints (column a) within `max_bits` of each other.

    Pairs that are connected through others may be left out, so the number of links stays in
    proportion to the fingerprints. Pairs of trie nodes with more than `NODE_ROWS` fingerprints
    below them are split further, so that no task holds a large subtree.
    """
    blocks = _blocks(max_bits)
    turned = prints.select(
        F.posexplode(F.array(*[_turned(F.col("a"), first) for first, _ in blocks])).alias("block", "turned")
    )
    width = F.get(F.array(*[F.lit(w) for _, w in blocks]), F.col("block"))
    nodes = _with_low(turned.select("block", "turned", width.alias("depth"), F.lit(0).cast("long").alias("diff")))
    pair, ready = ["block", "low", "diff"], []
    while True:
        sizes = nodes.groupBy(pair).agg(F.count("*").alias("size"), (F.min(_path()) != F.max(_path())).alias("both"))
        nodes = saved(nodes.join(sizes.where("size > 1 AND (diff = 0 OR both)").drop("both"), pair))
        ready.append(nodes.where(F.col("size") <= NODE_ROWS))
        large = nodes.where(F.col("size") > NODE_ROWS)
        if large.isEmpty():
            break
        nodes = _split(large, max_bits)
    key = ["block", "depth", "low", "diff"]
    # Adding the smallest long turns the signed order into the unsigned one.
    return (
        reduce(DataFrame.unionByName, ready)
        .repartition(*key)
        .sortWithinPartitions(*key, F.col("turned").bitwiseXOR(F.lit(-(1 << 63))))
        .select(*key, "turned")
        .mapInArrow(_walk_nodes(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Fingerprint and group of every document: key, simhash (long), root, component_id.

    Documents are in one group if a chain of fingerprints connects theirs, each within
    `max_bits` differing bits of the next. `component_id` is the smallest key of the group and
    `root` its smallest fingerprint. Null and empty texts share fingerprint zero. A null key is
    never a component_id unless the whole group has no other. Repeated rows stay repeated, and
    other columns are left behind. An empty table gives no rows.
    """
    found = saved(docs.select(F.col(key), fingerprint_column(F.col(text), words).alias("simhash")))
    groups = group_labels(found, key, max_bits)
    return found.join(groups, "simhash").select(key, "simhash", "root", "component_id")


def group_labels(found: DataFrame, key: str, max_bits: int) -> DataFrame:
    """Per distinct fingerprint: simhash, its group's root and the group's smallest key."""
    prints = saved(found.groupBy("simhash").agg(F.min(key).alias("first_key")))
    links = fingerprint_links(prints.select(F.col("simhash").alias("a")), max_bits)
    roots = component_roots(links).withColumnRenamed("node", "simhash")
    labelled = prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    keys = labelled.groupBy("root").agg(F.min("first_key").alias("component_id"))
    return labelled.select("simhash", "root").join(keys, "root").select("simhash", "root", "component_id")


def keep_one_per_group(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The documents without their near-duplicates: of each group the one with the smallest key.

    All columns are kept. If the smallest key is repeated, or no document of a group has a key,
    one of the rows in question stays.
    """
    hash_name, id_name = "_near_duplicate_text", "_near_duplicate_key"
    hashed = F.xxhash64(F.col(text))
    found = saved(docs.select(F.col(key), fingerprint_column(F.col(text), words).alias("simhash"), hashed.alias(hash_name)))
    groups = group_labels(found, key, max_bits)
    chosen = (
        found.join(groups, "simhash")
        .where(F.col(key).eqNullSafe(F.col("component_id")))
        .groupBy("root", F.col(key).alias(id_name))
        .agg(F.min(hash_name).alias(hash_name))
        .select(hash_name, id_name)
    )
    marked = docs.withColumn(hash_name, hashed)
    same = (marked[hash_name] == chosen[hash_name]) & marked[key].eqNullSafe(chosen[id_name])
    kept = marked.join(chosen, same, "left_semi").dropDuplicates([hash_name, key])
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def fingerprint_components(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint as 16 hexadecimal digits and the smallest id of its group."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )
