"""Shared beginnings of conversations as a trie, with totals rolled up in depth bands.

A node is a sequence of first turns that some conversations have in common; below the empty
root each turn leads one level down. Storing or computing each node once instead of once for
each conversation saves the repeated tokens, and the totals say where.

Totals of whole subtrees come in bands of equal height. Within its band each node is added to
all its ancestors at once. Then the finished totals of each band's top nodes are added to their
ancestors in the band above, from the lowest band upwards. A node so turns into no more rows
than a band is high, and there are no more rounds than bands.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

WORD = r"[^ \t-\r]+"
# Height of the bands, unless conversations are so long that higher bands save rounds.
BAND = 8


def _running(rows: DataFrame, values: dict[str, Column], total: Callable, both: Callable) -> DataFrame:
    """Adds, under each name, the `total` of a value over the conversation up to the row.

    `rows` lies in ranges (column part) of conversation and order. Each range is totalled on its
    own and takes over what the ranges before it hold of its first conversation, with `both`.
    Only such conversations have a remainder, so there are fewer of them than ranges.
    """
    rows = rows.select("*", *[value.alias(f"_{name}") for name, value in values.items()])
    here = Window.partitionBy("part", "conv").orderBy("turn", "one", "two").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv", "part").agg(*[total(f"_{n}").alias(f"_{n}") for n in values])
    rest = sums.select(
        F.struct("conv", "part").alias("_place"), F.row_number().over(Window.partitionBy("conv").orderBy("part")).alias("_nth"),
        *[total(f"_{n}").over(before).alias(f"_{n}_before") for n in values],
    ).where("_nth > 1")
    totals = [both(total(f"_{n}").over(here), F.lit(0).cast("long")).alias(n) for n in values]
    counted = rows.select(*[c for c in rows.columns if c[0] != "_"], *totals)
    joined = counted.join(F.broadcast(rest), F.struct("conv", "part").eqNullSafe(F.col("_place")), "left")
    whole = [both(F.col(n), F.coalesce(f"_{n}_before", F.lit(0).cast("long"))).alias(n) for n in values]
    return joined.select(*[c for c in counted.columns if c not in values], *whole)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's node: conv, depth, words, a 128-bit hash (a, b) of all turns so far, parent.

    Every turn is hashed with its place in the conversation; the hashes of the first turns are
    combined by exclusive or. So a very long conversation can be spread over many tasks, and
    taking the last turn out again gives the parent.
    """
    said = turns.select(
        "conv", "turn", F.xxhash64(F.lit(1), "role", "text").alias("one"), F.xxhash64(F.lit(2), "role", "text").alias("two"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    ranged = saved(said.repartitionByRange("conv", "turn", "one", "two").withColumn("part", F.spark_partition_id()))
    placed = saved(_running(ranged, {"depth": F.lit(1).cast("long")}, F.sum, Column.__add__))
    last = {"a": F.xxhash64("depth", "one"), "b": F.xxhash64("depth", "two")}
    hashed = _running(placed, last, F.bit_xor, Column.bitwiseXOR)
    parent = F.struct(*[F.col(name).bitwiseXOR(value).alias(name) for name, value in last.items()])
    return hashed.select("conv", "depth", "words", "a", "b", parent.alias("parent"))


def _id_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversation ids of each node, in ascending order.

    The ids of a node stream through one task in sorted order and are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(a=a, b=b, ends_sha256=d) for (a, b), d in found], schema=pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            found = []
            keys = list(zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()))
            ids = pc.fill_null(pc.cast(batch.column("conv"), pa.string()), "").to_pylist()
            at = 0
            while at < len(keys):
                end = at + 1
                while end < len(keys) and keys[end] == keys[at]:
                    end += 1
                if keys[at] == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        found.append((node, digest.hexdigest()))
                    node, digest = keys[at], hashlib.sha256()
                digest.update(",".join(ids[at:end]).encode())
                at = end
            yield rows(found)
        if node is not None:
            yield rows([(node, digest.hexdigest())])

    sorted_ids = endings.repartition("a", "b").sortWithinPartitions("a", "b", "conv").select("a", "b", "conv")
    return sorted_ids.mapInArrow(run, "a long, b long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, band: int) -> DataFrame:
    """Sums of `leaf` and `saved` over each node's subtree: columns a, b, leaves, saved_tokens.

    `nodes` has a, b, depth, leaf, saved, up (the node's ancestors in its band, itself
    included) and above (the same of its parent, for the top nodes of a band).
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    level = F.floor(F.col("depth") / band).cast("int")
    within = nodes.select(F.explode("up").alias("node"), level.alias("level"), F.col("leaf").alias("leaves"), F.col("saved").alias("saved_tokens"))
    inside = saved(within.groupBy("level", "node").agg(*sums))
    tops = saved(nodes.where(F.col("depth") % band == 0).select(F.struct("a", "b").alias("node"), "above"))
    deepest = inside.agg(F.max("level")).first()[0]
    done, carried = [], None
    for number in range(-1 if deepest is None else deepest, -1, -1):
        own = inside.where(F.col("level") == number).drop("level")
        if carried is not None:
            own = own.unionByName(carried).groupBy("node").agg(*sums)
        own = saved(own)
        done.append(own)
        carried = own.join(tops, "node").select(F.explode("above").alias("node"), "leaves", "saved_tokens")
    whole = inside.drop("level").limit(0)
    for part in done:
        whole = whole.unionByName(part)
    return whole.select("node.*", "leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, band: int | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in `turns`.

    `turns` has conv_id, turn, role and text. Turns are ordered by `turn`, null first; equal
    numbers by a hash of what is said. A null role or text counts as empty, a null conv_id as
    one conversation. `members` can name further conversations (conv_id) that have no turns.
    Repeated rows are repeated turns; other columns are not read. No conversations, no rows.

    Columns: conv_id (smallest conversation that begins so; its first `depth` turns are the
    node's), depth, parent_conv_id, n_convs, n_children, n_leaves (childless nodes of the
    subtree), saved_tokens (words of the subtree's turns that are there more than once) and
    ends_sha256 (hash of the ids of conversations that end here).
    """
    blank = F.lit("")
    rows = saved(_prefixes(turns.select(
        F.col("conv_id").alias("conv"), "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    )))
    longest = rows.agg(F.max("depth")).first()[0] or 0
    height = band or max(BAND, math.isqrt(longest))
    silent = rows.select("conv").limit(0) if members is None else members.select(F.col("conv_id").alias("conv"))
    nothing = F.lit(0).cast("long")
    ends = rows.select("conv", "depth", "a", "b").union(silent.select("conv", nothing, nothing, nothing)).groupBy("conv").agg(
        F.max(F.struct("depth", "a", "b")).alias("end")
    )
    ends = saved(ends.select("conv", "end.a", "end.b"))

    # Ancestors within the band: a conversation has no more turns there than the band is high.
    own = Window.partitionBy("conv", "level").orderBy("depth")
    node = F.struct("a", "b")
    root = F.struct(nothing.alias("a"), nothing.alias("b"))
    path = F.collect_list(node).over(own.rowsBetween(Window.unboundedPreceding, 0))
    walked = rows.withColumn("level", F.floor(F.col("depth") / height)).select(
        "*", F.when(F.col("level") == 0, F.concat(F.array(root), path)).otherwise(path).alias("up")
    )
    found = walked.groupBy("a", "b").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
        F.min("words").alias("words"), F.min("up").alias("up"), F.min("parent").alias("parent"),
    )
    everyone = ends.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        nothing.alias("a"), nothing.alias("b"), "conv_id", "n_convs", nothing.alias("depth"), nothing.alias("words"),
        F.array(root).alias("up"), F.lit(None).cast(walked.schema["parent"].dataType).alias("parent"),
    )
    found = saved(found.unionByName(everyone))
    above = found.select(F.struct("a", "b").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("up").alias("above"))
    children = found.where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children")).select("parent.*", "n_children")
    nodes = saved(
        found.join(above, "parent", "left").join(children, ["a", "b"], "left")
        .withColumn("n_children", F.coalesce("n_children", nothing))
        .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )
    nobody = F.sha2(F.lit(""), 256)
    return nodes.join(subtree_totals(nodes, height), ["a", "b"]).join(_id_digests(ends), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"),
    )
