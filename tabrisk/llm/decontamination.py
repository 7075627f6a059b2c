"""Finding benchmark questions in documents, also when their numbers, names or units changed.

Texts are turned into templates: numbers, names and units become typed placeholders, other
words are lower-cased and lose their punctuation. Windows of a few template words are hashed
and joined between documents and benchmark. For the matches, the values behind the
placeholders are compared: a re-parameterised question replaces each value by the same other
value throughout, a chance match does not. Windows copied word for word always count.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

WINDOW = 8
# Tables up to this many rows of a few fixed-width columns are sent to every executor.
BROADCAST_ROWS = 1_000_000

NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion half third quarter dozen"
).split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms "
    "ounce ounces pound pounds ton tons ml l liter liters litre litres gallon gallons second seconds "
    "minute minutes hour hours day days week weeks month months year years cent cents dollar dollars "
    "euro euros degree degrees watt watts volt volts percent mph kmh"
).split()

# A private-use character in front of a word marks it as a name. Another stands for digits.
_NAME = "\ue000"
_DIGITS = "\ue001"
_SPACE = r"\x20\x09-\x0D"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[{_SPACE}]+"), "")


def plain_text(text: Column) -> Column:
    """Lower-case text without punctuation, with names marked.

    A name is a capitalised word that follows a word or comma within a sentence.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;]\x20)(?=\p{Lu}\p{Ll})", _NAME)
    return F.lower(F.regexp_replace(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{_NAME}{_SPACE}]+", ""))


def template_words(plain: Column) -> Column:
    """The words of plain text, with each number, name and unit replaced by a placeholder."""

    def placeholder(word: Column) -> Column:
        named = F.concat(F.substring_index(word, _NAME, 1), F.lit("0n"))
        return (
            F.when(F.contains(word, F.lit(_DIGITS)) | word.isin(NUMBER_WORDS), "0")
            .when(word.isin(UNITS), "0u")
            .when(F.contains(word, F.lit(_NAME)), named)
            .otherwise(word)
        )

    return F.transform(_words(F.regexp_replace(plain, r"\p{N}+", _DIGITS)), placeholder)


def _literal_words(plain: Column) -> Column:
    return _words(F.replace(plain, F.lit(_NAME), F.lit("")))


def _hashes(words: Column, kind: str) -> Column:
    """The hash of each word. The kind keeps literal words apart from template words."""
    return F.transform(words, lambda w: F.xxhash64(F.lit(kind), w))


def _windows(hashes: Column, size: int) -> Column:
    """The hash of each run of `size` word hashes, in order; none for a shorter text.

    It equals the hash of the run as an array, without making one for each run.
    """
    last = F.size(hashes) - size
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _is_slot(word: Column) -> Column:
    return word.isin("0", "0u", "0n")


def _sized(df: DataFrame) -> DataFrame:
    """`df` with a broadcast hint if it was counted to be small; Spark joins it by shuffle if not."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_windows(benchmark: DataFrame, text: str, key: str, window: int) -> DataFrame:
    """Per window of each benchmark text: size, item, position, the words in it, and two hashes.

    `copy` is the hash of the words themselves and `hash` that of the template. A template in
    which most words are placeholders says too little: such a window is `exact`, and both hashes
    are that of the words. Windows that several items share, like those of a common instruction,
    are left out, unless an item has no others.
    """
    plain = benchmark.select(F.col(key).alias("item"), plain_text(F.col(text)).alias("plain")).distinct()
    split = plain.select(
        "item", _words(F.col("plain")).alias("words"), template_words(F.col("plain")).alias("template"),
        _literal_words(F.col("plain")).alias("literal"),
    )
    sized = split.withColumn("size", F.least(F.size("words"), F.lit(window))).where("size > 0")
    starts = sized.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    cut = starts.select(
        "item", "size", "at", F.slice("words", F.col("at"), F.col("size")).alias("words"),
        F.slice("template", F.col("at"), F.col("size")).alias("template"),
        F.slice("literal", F.col("at"), F.col("size")).alias("literal"),
    )
    exact = 2 * F.size(F.filter("template", _is_slot)) > F.col("size")
    copy = F.xxhash64(_hashes(F.col("literal"), "literal"))
    key = F.when(exact, copy).otherwise(F.xxhash64(_hashes(F.col("template"), "template")))
    found = saved(cut.select("item", "size", "at", "literal", "template", exact.alias("exact"), key.alias("hash"), copy.alias("copy")))
    shared = found.groupBy("hash").agg((F.min("item") != F.max("item")).alias("shared"))
    marked = found.join(shared, "hash").withColumn("shared", F.coalesce("shared", F.lit(False)))
    return marked.withColumn("alone", ~F.min("shared").over(Window.partitionBy("item"))).where("NOT (shared AND alone)").drop("shared", "alone")


def find_benchmark_texts(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
    window: int = WINDOW,
    min_share: float = 0.5,
    min_windows: int = 6,
) -> DataFrame:
    """Documents that hold a benchmark text, one row for each such pair.

    Columns: the document's key and text_hash, the item's key, `share` of the item's windows
    found, and `changed`, whether values behind placeholders differ. A pair counts from
    `min_windows` found windows on, or `min_share` of them if that is fewer; the defaults take
    13 words in a row, or half of a shorter item. An item shorter than `window` words is one
    window of its own length. Windows made mostly of numbers, names and units are found only
    with the same values; a pair also counts if enough of the item's other windows are found.
    Null and empty texts match nothing; null keys stay null; repeated rows of a document or an
    item give one result; other columns are left behind.
    """
    items = saved(benchmark_windows(benchmark, item_text, item_key, window))
    loose = F.when(~F.col("exact"), F.col("at"))
    totals = items.groupBy("item").agg(F.count_distinct("at").alias("total"), F.count_distinct(loose).alias("total_loose"))
    sizes = [r["size"] for r in items.select("size").distinct().collect()]  # none above `window`
    known = items.select(F.explode(F.array("hash", "copy")).alias("hash"), "item", F.col("at").alias("item_at"), "exact").distinct()

    source = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    plain = source.select("doc", "text_hash", plain_text(F.col("text")).alias("plain"))
    hashed = plain.select(
        "doc", "text_hash", _hashes(_literal_words(F.col("plain")), "literal").alias("literal"),
        _hashes(template_words(F.col("plain")), "template").alias("template"),
    )
    runs = [_windows(F.col(words), size) for size in sizes for words in ("literal", "template")]
    each = hashed.select("doc", "text_hash", F.explode(F.array(*runs).cast("array<array<bigint>>")).alias("run"))
    cut = each.select("doc", "text_hash", F.posexplode("run").alias("at", "hash"))
    hits = saved(cut.join(_sized(known), "hash").drop("hash").distinct())

    # Values behind placeholders, for hits whose window has any.
    slotted = items.where(~F.col("exact") & F.exists("template", _is_slot)).select("item", F.col("at").alias("item_at"), "literal", "template")
    to_compare = saved(hits.join(_sized(slotted), ["item", "item_at"]))
    wanted = to_compare.select(F.col("doc").alias("d"), F.col("text_hash").alias("h")).distinct()
    texts = source.join(_sized(saved(wanted)), F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left_semi")
    own = texts.dropDuplicates(["doc", "text_hash"]).select(
        F.col("doc").alias("d"), F.col("text_hash").alias("h"), _literal_words(plain_text(F.col("text"))).alias("own")
    )
    pairs = F.zip_with(
        F.arrays_zip("literal", "template"),
        F.slice("own", F.col("at") + 1, F.size("literal")),
        lambda a, b: F.struct(a["literal"].alias("old"), b.alias("new"), _is_slot(a["template"]).alias("slot")),
    )
    offset = F.col("at") - F.col("item_at")
    compared = saved(
        to_compare.join(own, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")))
        .select("doc", "text_hash", "item", "item_at", offset.alias("offset"), F.filter(pairs, lambda v: v["slot"]).alias("values"))
        .withColumn("differs", F.exists("values", lambda v: v["old"] != v["new"]))
    )
    # Within one alignment, each item value must have become one document value. Different item
    # values may have become the same.
    alignment = ["doc", "text_hash", "item", "offset"]
    values = compared.select(*alignment, F.explode("values").alias("v")).select(*alignment, "v.old", "v.new").distinct()
    checked = values.groupBy(alignment).agg(
        (F.count("*") == F.count_distinct("old")).alias("consistent"), F.max(F.col("old") != F.col("new")).alias("changed")
    )
    # The check decides only about windows with other values; the rest are copies.
    differing = compared.where("differs").select(*alignment, "item_at", F.lit(True).alias("differs")).distinct()

    def same(left: str, right: str, *more: str) -> Column:
        return reduce(Column.__and__, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in [*alignment, *more]))

    kept = (
        hits.withColumn("offset", offset).alias("hit")
        .join(checked.alias("c"), same("hit", "c"), "left")
        .join(differing.alias("d"), same("hit", "d", "item_at"), "left")
        .where(F.coalesce("consistent", F.lit(True)) | F.col("differs").isNull())
    )
    found = kept.groupBy("hit.doc", "hit.text_hash", "hit.item").agg(
        F.count_distinct("hit.item_at").alias("found"),
        F.count_distinct(F.when(~F.col("hit.exact"), F.col("hit.item_at"))).alias("found_loose"),
        F.max(F.coalesce("changed", F.lit(False))).alias("changed")
    )

    def enough(count: str, total: str) -> Column:
        return (F.col(count) > 0) & (F.col(count) >= F.least(F.lit(min_windows), F.ceil(F.col(total) * min_share)))

    return (
        found.join(_sized(totals.withColumnRenamed("item", "i")), F.col("item").eqNullSafe(F.col("i")))
        .where(enough("found", "total") | enough("found_loose", "total_loose"))
        .select(
            F.col("doc").alias(key), "text_hash", F.col("item").alias(item_key),
            (F.col("found") / F.col("total")).alias("share"), "changed",
        )
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of document and benchmark item, with the share of the item found in the document."""
    found = find_benchmark_texts(docs, benchmark)
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("changed").alias("changed"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark text, with all their columns."""
    found = find_benchmark_texts(docs, benchmark, text=text, key=key)
    marks = saved(found.select(F.col(key).alias("_found_key"), F.col("text_hash").alias("_found_text")).distinct())
    same = docs[key].eqNullSafe(F.col("_found_key")) & (F.xxhash64(docs[text]) == F.col("_found_text"))
    return docs.join(_sized(marks), same, "left_anti")
