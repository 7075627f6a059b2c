"""Near-duplicate documents by the overlap of their word runs, with a chosen-path set join.

A text is the set of its distinct runs of three words. Two texts are linked if the runs they
share are a given part of all their runs. Candidates come from random trees over minwise
tokens, where the n-th token of a set is its run with the smallest value under the n-th hash:

* documents with the same first token share a node, one token a tree;
* the documents of a small node are all compared by their tokens;
* a larger node branches: it chooses one or two further tokens, 1 / similarity on average, and
  its documents go to the children their tokens lead to. A pair at the limit then stays
  together in as many children as it leaves, so deep nodes still find it.

Independent trees are repeated until the chance to miss a pair is negligible. Documents that
candidates connect form a cluster, and only there are the whole sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.components import component_roots, saved
from tabrisk.llm.simhash import spanning_links

SEED = 42
TOKENS = 64
TREES = 10
# Documents of a node that are compared with each other at once; larger nodes branch.
SMALL_NODE = 4096
# Nodes that are still larger after so many tokens hold texts alike almost word for word. A
# document has at most (1 / similarity) ** LEVELS rows a tree.
LEVELS = 8
# Least share of equal tokens of a candidate: 4.5 standard deviations below a similarity of 0.85.
MARGIN = 4.5
# Documents of a cluster that all others of it are compared with in one round.
BLOCK = 1024


def word_runs(text: str | None, words: int = 3) -> np.ndarray:
    """Hashes of the distinct runs of `words` words, in order; a shorter text is one run."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    run = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(parts) - run + 1]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends[run - 1 :].tolist())
    return np.unique(np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts)))


def minwise_tokens(runs: np.ndarray, count: int = TOKENS) -> np.ndarray:
    """For each of `count` hashes the smallest value over the set, cut to 32 bits."""
    rng = np.random.default_rng(SEED)
    factors = rng.integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = runs ^ (runs >> np.uint64(31))
    least = np.full(count, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(mixed), 4096):
        values = (mixed[at : at + 4096, None] * factors) >> np.uint64(32)
        np.minimum(least, values.min(0).astype(np.uint32), out=least)
    return least


def _sketches(words: int):
    """Per text: number of runs, a hash of the whole set and its minwise tokens."""

    @F.pandas_udf("n long, same long, tokens array<int>")
    def run(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for text in batch:
            runs = word_runs(text, words)
            same = xxhash.xxh64_intdigest(runs.tobytes(), SEED) - (1 << 63)
            rows.append((len(runs), same, minwise_tokens(runs).view(np.int32) if len(runs) else None))
        return pd.DataFrame(rows, columns=["n", "same", "tokens"])

    return run


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of batches sorted by node, cut so that no node is spread over two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        if held and held[-1].column("node")[-1].as_py() != nodes[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(nodes, nodes[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _link_rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _compare_nodes(least: float):
    """Compare all documents of each node by their tokens; links that connect the similar ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_nodes(batches):
            same, nodes = table["same"].to_numpy(), table["node"].to_numpy()
            tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(len(same), TOKENS)
            label = np.arange(len(same))
            # Each row meets the one `step` places after it, as long as they share a node.
            for step in range(1, len(same)):
                left = np.flatnonzero(nodes[:-step] == nodes[step:])
                if not len(left):
                    break
                left = left[label[left] != label[left + step]]
                left = left[(tokens[left] == tokens[left + step]).mean(1) >= least]
                if len(left):
                    moved = np.flatnonzero(label != np.arange(len(same)))
                    label = spanning_links(len(same), np.append(left, moved), np.append(left + step, label[moved]))
            moved = np.flatnonzero(label != np.arange(len(same)))
            yield _link_rows(same[moved], same[label[moved]])

    return run


def candidate_links(sketches: DataFrame, similarity: float, trees: int = TREES) -> DataFrame:
    """Links a, b between sets (columns same, tokens) that may be similar, by chosen paths.

    Nodes that stay large down to the last level are linked as a whole. Links that others
    already imply are left out, so their number grows with the documents and the trees.
    """
    least = similarity - MARGIN * (similarity * (1 - similarity) / TOKENS) ** 0.5
    second = F.lit(int(1000 * (1 / similarity - 1)))
    starts = [F.xxhash64(F.lit(t), F.get("tokens", F.lit(t))) for t in range(trees)]
    level = sketches.select("same", F.explode(F.array(*starts)).alias("node"))
    links = None
    for depth in range(1, LEVELS + 1):
        sizes = level.groupBy("node").agg(F.count("*").alias("size"), F.min("same").alias("first")).where("size > 1")
        level = saved(level.join(sizes, "node"))
        small = (
            level.where(F.col("size") <= SMALL_NODE).join(sketches.select("same", "tokens"), "same")
            .repartition("node").sortWithinPartitions("node").select("node", "same", "tokens")
            .mapInArrow(_compare_nodes(least), "a long, b long")
        )
        large = level.where(F.col("size") > SMALL_NODE)
        if depth == LEVELS:
            small = small.union(large.select("same", "first"))
        links = saved(small if links is None else links.union(small))
        if depth == LEVELS or large.isEmpty():
            break
        # The node chooses the tokens, so that all its documents follow the same ones.
        one, two = F.pmod(F.xxhash64("node", F.lit(1)), F.lit(TOKENS)), F.pmod(F.xxhash64("node", F.lit(2)), F.lit(TOKENS))
        chosen = F.when(F.pmod(F.xxhash64("node", F.lit(3)), F.lit(1000)) < second, F.array(one, two)).otherwise(F.array(one))
        level = (
            large.join(sketches.select("same", "tokens"), "same")
            .select("same", "node", "tokens", F.explode(F.array_distinct(chosen)).alias("turn"))
            .select("same", F.xxhash64("node", "turn", F.get("tokens", F.col("turn").cast("int"))).alias("node"))
        )
    return links


class RunIndex:
    """The word runs of a block of documents in one sorted array, to be looked up at once."""

    def __init__(self, block: list[tuple[int, np.ndarray]], percent: int):
        self.percent = percent
        self.names = np.array([name for name, _ in block], np.int64)
        self.sizes = np.array([len(runs) for _, runs in block], np.int64)
        values = np.concatenate([runs for _, runs in block])
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(block)), self.sizes)[order]
        self.groups = np.arange(len(block))

    def links(self, name: int, runs: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect a document and all those of the block that share enough runs with it.

        What earlier documents have connected is not linked again, so there are no more links
        than documents.
        """
        low, high = np.searchsorted(self.values, runs), np.searchsorted(self.values, runs, "right")
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.owners[at], minlength=len(self.names))
        close = np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(runs) - shared))
        if not len(close):
            return []
        groups, first = np.unique(self.groups[close], return_index=True)
        self.groups[np.isin(self.groups, groups)] = groups[0]
        names = self.names[close[first]].tolist()
        return [(name, other) for other in names if other != name]


def _confirm(percent: int, words: int):
    """Compare the documents of each place with its block, whose rows come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: int | None = None
        block: list[tuple[int, np.ndarray]] = []
        index: RunIndex | None = None

        def closed() -> tuple[RunIndex, list[tuple[int, int]]]:
            made = RunIndex(block, percent)
            return made, [link for name, runs in block for link in made.links(name, runs)]

        for batch in batches:
            links: list[tuple[int, int]] = []
            for now, queried, same, text in zip(*(batch.column(c).to_pylist() for c in ("place", "queried", "same", "text"))):
                if now != place:
                    if block and index is None:
                        links += closed()[1]
                    place, block, index = now, [], None
                runs = word_runs(text, words)
                if queried:
                    block.append((same, runs))
                    continue
                if index is None:
                    index, inner = closed()
                    links += inner
                links += index.links(same, runs)
            yield _link_rows(*np.array(links, np.int64).reshape(-1, 2).T)
        if block and index is None:
            yield _link_rows(*np.array(closed()[1], np.int64).reshape(-1, 2).T)

    return run


def confirmed_groups(members: DataFrame, similarity: float, words: int = 3) -> DataFrame:
    """Groups of truly similar documents within clusters: columns same, root.

    `members` has cluster, same and text, one row for each set. In each round a block of every
    cluster is compared with all its documents. Documents of the cluster's largest group are
    left out of later blocks: they are connected, and every other document still meets them
    all. So no link between groups is missed, while a cluster of very many copies takes few
    rounds. A round has four times as many blocks as the one before, on tasks of their own.
    """
    members = saved(members)
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    waiting = members.join(sizes, "cluster").select("cluster", "same", "size")
    roots, blocks = None, 1
    while True:
        # Hashes of sets are random, so the smallest of them are a random choice.
        rank = F.row_number().over(Window.partitionBy("cluster", "band").orderBy("same"))
        banded = waiting.withColumn("band", F.pmod("same", F.lit(blocks)))
        block = saved(banded.withColumn("rank", rank).where(F.col("rank") <= BLOCK).drop("rank"))
        asked = block.groupBy("cluster").agg(F.first("size").alias("size"), F.collect_set("band").alias("bands"))
        parts = F.ceil(F.col("size") / (4 * BLOCK)).cast("int")
        own_part = F.array(F.pmod(F.xxhash64("same"), parts).cast("int"))
        # Places are settled on short rows, and then the texts move there.
        places = (
            members.select("cluster", "same").join(asked, "cluster").join(block.select("same", F.col("band").alias("own")), "same", "left")
            .select("cluster", "same", "size", "own", F.explode("bands").alias("band"))
            .withColumn("queried", F.coalesce(F.col("own") == F.col("band"), F.lit(False)))
            .withColumn("part", F.explode(F.when(F.col("queried"), F.sequence(F.lit(0), parts - 1)).otherwise(own_part)))
            .select("same", "queried", F.xxhash64("cluster", "band", "part").alias("place"))
        )
        found = (
            members.select("same", "text").join(places, "same")
            .repartition("place").sortWithinPartitions("place", F.col("queried").desc())
            .select("place", "queried", "same", "text").mapInArrow(_confirm(round(100 * similarity), words), "a long, b long")
        )
        # What earlier rounds have connected goes on as one link from each member to its root.
        links = found if roots is None else found.union(roots)
        roots = component_roots(links).select(F.col("node").alias("same"), "root")
        left = saved(waiting.where(F.col("size") > BLOCK).join(block.select("same"), "same", "left_anti"))
        if left.isEmpty():
            return roots
        named = members.join(roots, "same", "left").select("cluster", "same", F.coalesce("root", "same").alias("root"))
        counts = named.groupBy("cluster", "root").agg(F.count("*").alias("n"))
        largest = counts.groupBy("cluster").agg(F.max_by("root", "n").alias("root"))
        outside = named.join(largest, ["cluster", "root"], "left_anti").select("same")
        waiting = saved(left.join(outside, "same", "left_semi").select("cluster", "same", "size"))
        if waiting.isEmpty():
            return roots
        blocks *= 4


def similar_documents(
    docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 3, similarity: float = 0.85
) -> DataFrame:
    """Group of every document: key, n_shingles (runs in its set), component_id, kept.

    Two documents are linked if they share at least `similarity` of all their runs (in whole
    per cent), and groups are what links connect. `component_id` is the smallest key of the
    group; `kept` marks the document that has it. Letters A to Z count as small ones. Null and
    empty texts have no runs and stay alone. Repeated rows stay repeated. A null key is a
    component_id only where a whole group has no other. Other columns are left behind. An empty
    table gives no rows.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    letters = F.xxhash64("text").alias("letters")
    found = saved(source.select("key", letters, _sketches(words)("text").alias("s")).select("key", "letters", "s.*"))
    sets = saved(
        found.where("n > 0").groupBy("same").agg(
            F.min("key").alias("first"), F.min(F.struct("key", "letters")).alias("stands"), F.first("tokens").alias("tokens")
        )
    )
    clusters = component_roots(candidate_links(sets, similarity)).select(F.col("node").alias("same"), F.col("root").alias("cluster"))
    # One text stands for all with the same set.
    chosen = saved(clusters.join(sets.select("same", "stands"), "same"))
    members = source.join(chosen, F.struct("key", letters).eqNullSafe(F.col("stands"))).dropDuplicates(["same"])
    roots = confirmed_groups(members.select("cluster", "same", "text"), similarity, words)
    named = sets.select("same", "first").join(roots, "same", "left").withColumn("root", F.coalesce("root", "same"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "root").select("same", "component_id")
    joined = found.join(groups, (found["same"] == groups["same"]) & (F.col("n") > 0), "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key"))
    return joined.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id"))
    )
