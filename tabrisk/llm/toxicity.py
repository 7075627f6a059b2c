"""Toxicity scores from boosted trees over a few dense features of a text.

The features are shares of insults, insults close to a second-person pronoun, capitals,
punctuation and disguised spellings. The lexicon is a list of word beginnings, learned from the
labelled rows and joined to a short fixed list. To keep the trees honest, the features of each
half of the training rows use a lexicon learned from the other half. Isotonic regression on
rows the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabrisk.llm.components import saved

# At most this many labelled rows are used for fitting.
MAX_ROWS = 20_000
# Letters in the word beginnings of the lexicon.
STEM = (4, 5, 6, 7, 8)
# A learned beginning is in this share of the toxic rows and so many times as common there.
MIN_SUPPORT, MIN_LIFT = 0.02, 15.0

# Beginnings of common English, German, French and Spanish insults.
INSULTS = frozenset(
    "idiot moron stupid loser scum trash pathet worthl disgus dumb jerk bastar asshol bitch "
    "wichse arschl schlam dummko trotte drecks abscha connar salope abruti imbeci encule pouffi "
    "gilipo estupi pendej cabron imbéci basura".split()
)
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
    "tú ti tus usted ustedes vosotros".split()
)
NEAR = 5  # words between an insult and a second-person pronoun

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"\b[a-z]+[0-9@$!*]+[a-z]+[a-z0-9@$!*]*")
PLAIN = str.maketrans("013457@$!", "oieastasi")

_UPPER = np.arange(256)
_UPPER = (_UPPER >= 65) & (_UPPER <= 90)
_MARKS = np.array([chr(b) in "!?" for b in range(256)])
_PUNCTUATION = np.array([chr(b) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" for b in range(256)])


def _listed(word: str, lexicon: frozenset[str]) -> bool:
    return any(word[:n] in lexicon for n in STEM)


def text_features(text: str | None, lexicon: frozenset[str], heads: frozenset[str]) -> list[float]:
    """The dense features of one text; `heads` are the first four letters of the lexicon.

    Shares of insults, insults near a second person, capitals, exclamation and question marks,
    punctuation, disguised words and disguised insults, then the number of insults on a log scale.
    """
    text = text or ""
    lowered = text.lower()
    words = WORD.findall(lowered)
    hits = [i for i, w in enumerate(words) if w[:4] in heads and _listed(w, lexicon)]
    aimed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    disguised = DISGUISED.findall(lowered)
    uncovered = sum(_listed(d.translate(PLAIN), lexicon) for d in disguised)
    count = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    per_word, per_letter = max(1, len(words)), max(1, sum(map(len, words)))
    return [
        (len(hits) + uncovered) / per_word,
        aimed / per_word,
        count[_UPPER].sum() / per_letter,
        count[_MARKS].sum() / per_word,
        count[_PUNCTUATION].sum() / per_letter,
        len(disguised) / per_word,
        uncovered / per_word,
        float(np.log1p(len(hits) + uncovered)),
    ]


def feature_column(text: Column, lexicon: frozenset[str]) -> Column:
    heads = frozenset(s[:4] for s in lexicon)

    @F.pandas_udf("array<double>")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series([text_features(t, lexicon, heads) for t in batch])

    return run(text)


def learn_lexicons(rows: DataFrame) -> dict[int | None, frozenset[str]]:
    """Lexicons from rows with text, toxic and half (0 or 1): one without each half, one of all.

    A beginning counts once for each row.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0))
    stems = F.array_distinct(F.flatten(F.array(*[F.transform(words, lambda w: F.substring(w, 1, n)) for n in STEM])))
    counts = (
        rows.select("toxic", "half", F.explode(stems).alias("stem"))
        .groupBy("stem")
        .agg(*[F.count_if((F.col("toxic") == t) & (F.col("half") == h)).alias(f"n{t}{h}") for t in (0, 1) for h in (0, 1)])
    )
    sizes = defaultdict(int, {(r.toxic, r.half): r["count"] for r in rows.groupBy("toxic", "half").count().collect()})
    least = max(4, int(MIN_SUPPORT * min(sizes[1, 0], sizes[1, 1])))
    found = counts.where(F.greatest("n10", "n11") >= least).where("n10 + n11 > n00 + n01").collect()
    out = {}
    for left_out in (0, 1, None):
        halves = [h for h in (0, 1) if h != left_out]
        toxic, clean = (sum(sizes[t, h] for h in halves) for t in (1, 0))
        support = max(4, MIN_SUPPORT * toxic)
        chosen = set()
        for r in found:
            bad, good = (sum(r[f"n{t}{h}"] for h in halves) for t in (1, 0))
            if bad >= support and bad / max(1, toxic) >= MIN_LIFT * (good + 0.5) / max(1, clean):
                chosen.add(r.stem)
        out[left_out] = INSULTS | chosen
    return out


@dataclass
class ToxicityModel:
    """A fitted scorer; without both kinds of label it gives every text the share of toxic ones."""

    lexicon: frozenset[str]
    share: float
    trees: GBTClassificationModel | None = None
    scale: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """`docs` with a column from 0 to 1, higher for texts more likely toxic.

        Null and empty texts are scored as texts without words. No row is dropped.
        """
        if self.trees is None:
            return docs.withColumn(into, F.lit(self.share))
        marked = docs.withColumn("_tox_features", array_to_vector(feature_column(F.col(text), self.lexicon)))
        scored = self.trees.transform(marked).withColumn("_tox_raw", vector_to_array("_tox_probability")[1])
        scored = self.scale.transform(scored)
        return scored.withColumn(into, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "_tox_scaled"))).drop(
            "_tox_features", "_tox_margin", "_tox_probability", "_tox_class", "_tox_raw", "_tox_scaled"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "toxic",
    max_rows: int = MAX_ROWS,
) -> ToxicityModel:
    """Fit on documents with a label of 0 or 1, at most `max_rows` of them, chosen by hashed key.

    Rows without a key or label are not used; a key with several labels counts as toxic if one
    of them is 1, and one of its texts is used.
    """
    marks = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("key"))
        .agg(F.max(F.col(label).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    hashed = F.xxhash64("key", F.lit("part"))
    rows = saved(
        texts.join(F.broadcast(marks), "key")
        .groupBy("key", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic", F.pmod(hashed, F.lit(2)).cast("int").alias("half"), F.pmod(F.shiftright(hashed, 8), F.lit(4)).alias("part"))
    )
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    if len(counts) < 2:
        return ToxicityModel(INSULTS, share)
    lexicons = learn_lexicons(rows)
    table = saved(
        rows.select(
            F.col("toxic").cast("double").alias("toxic"),
            "part",
            array_to_vector(
                F.when(F.col("half") == 0, feature_column(F.col("text"), lexicons[0]))
                .otherwise(feature_column(F.col("text"), lexicons[1]))
            ).alias("_tox_features"),
        )
    )
    held = table.where("part = 0")
    if held.select("toxic").distinct().count() < 2 or table.where("part > 0").select("toxic").distinct().count() < 2:
        seen = held = table
    else:
        seen = table.where("part > 0")
    learner = GBTClassifier(featuresCol="_tox_features", labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    learner.setRawPredictionCol("_tox_margin").setProbabilityCol("_tox_probability").setPredictionCol("_tox_class")
    trees = learner.fit(seen.coalesce(4))
    ranked = trees.transform(held).select("toxic", vector_to_array("_tox_probability")[1].alias("_tox_raw"))
    scale = IsotonicRegression(featuresCol="_tox_raw", labelCol="toxic", predictionCol="_tox_scaled").fit(ranked)
    return ToxicityModel(lexicons[None], share, trees, scale)


def _held_out(key: str = "doc_id") -> Column:
    """One fifth of the documents, by the checksum of their key, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document; labels of held-out documents are not used."""
    model = fit_toxicity(docs, labels.where(~_held_out()))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents scored below the threshold, with all their columns."""
    scored = fit_toxicity(docs, labels.where(~_held_out())).score(docs, into="_toxicity")
    return scored.where(F.col("_toxicity") < threshold).select(*[F.col(f"`{c}`") for c in docs.columns])
