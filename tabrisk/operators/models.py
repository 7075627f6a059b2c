"""Binary classifiers on the prepared features: settings, fitting, scoring, importances.

Trees, forests and boosted trees are Spark ML estimators, fitted distributedly
(executors aggregate split statistics; only the model reaches the Spark driver). The
RBF-kernel SVM has no Spark estimator, so it is approximated; see `svm`.

Every fitted model takes its features in the order it was trained with.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.svm import FourierMap, fit_fourier_map, fit_hinge, signed_margin
from tabrisk.schema import FEATURES, KEY, LABEL
from tabrisk.session import new_table_path

KINDS = ("decision_tree", "random_forest", "gradient_boosting", "svm")
# Classifier names as users type them (compared trimmed and lower-cased), and their kind.
KIND_NAMES = {
    "decision tree": "decision_tree",
    "random forest": "random_forest",
    "gradient boosting": "gradient_boosting",
    "svm": "svm",
}
DEFAULT_SEED = 42
# Random Fourier features of the SVM unless its setting names another number.
RFF_COMPONENTS = 256
# Training data is laid out in partitions of FIT_ROWS_PER_PARTITION rows before a fit. A fit runs
# a job over all of them for each level of its trees, so from FIT_PARTITIONS on they get larger
# instead of more, up to MOST_ROWS_PER_PARTITION.
FIT_ROWS_PER_PARTITION = 25_000
FIT_PARTITIONS = 24
MOST_ROWS_PER_PARTITION = 1_000_000
# Depth to which trees are grown first if only nodes with a share of the rows may be split.
FIRST_DEPTH = 5


def classifier_kind(name: Column) -> Column:
    """Normalised kind of a typed classifier name; 'other' for unknown names."""
    norm = F.lower(F.trim(name))
    out = F.lit("other")
    for typed, kind in reversed(list(KIND_NAMES.items())):
        out = F.when(norm == F.lit(typed), F.lit(kind)).otherwise(out)
    return out


class InvalidSetting(ValueError):
    """A model setting that names an unknown classifier or holds an out-of-range value."""


@dataclass
class ModelSetting:
    """One classifier setting. NULL (None) parameters take the kind's defaults."""

    kind: str
    setting_id: int | None = None
    criterion: str | None = None
    max_features: str | None = None
    max_depth: int | None = None
    min_samples_split: float | None = None
    num_trees: int | None = None
    min_info_gain: float | None = None
    n_estimators: int | None = None
    learning_rate: float | None = None
    c: float | None = None
    seed: int | None = None
    gamma: float | None = None  # width of the SVM's kernel
    components: int | None = None  # size of its approximation

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> "ModelSetting":
        """Validated setting from a settings-table row; raises InvalidSetting naming the field."""
        name = row.get("classifier")
        norm = (name or "").strip().lower()
        if norm not in KIND_NAMES:
            raise InvalidSetting(f"classifier: unknown classifier name {name!r}")

        def get(k):
            v = row.get(k)
            if isinstance(v, float) and math.isnan(v):
                return None
            return v

        s = cls(
            kind=KIND_NAMES[norm],
            setting_id=get("setting_id"),
            criterion=get("criterion"),
            max_features=get("max_features"),
            max_depth=get("max_depth"),
            min_samples_split=get("min_samples_split"),
            num_trees=get("num_trees"),
            min_info_gain=get("min_info_gain"),
            n_estimators=get("n_estimators"),
            learning_rate=get("learning_rate"),
            c=get("c"),
            seed=get("seed"),
            gamma=get("gamma"),
            components=get("components"),
        )
        s.validate()
        return s

    def validate(self) -> None:
        def bad(field_name, value, rule):
            raise InvalidSetting(f"{field_name}: {value!r} is out of range ({rule})")

        if self.kind not in KINDS:
            raise InvalidSetting(f"classifier: unknown kind {self.kind!r}")
        if self.max_depth is not None and not 1 <= self.max_depth <= 30:
            bad("max_depth", self.max_depth, "1..30")
        if self.num_trees is not None and not 1 <= self.num_trees <= 1000:
            bad("num_trees", self.num_trees, "1..1000")
        if self.n_estimators is not None and not 1 <= self.n_estimators <= 1000:
            bad("n_estimators", self.n_estimators, "1..1000")
        if self.c is not None and not self.c > 0:
            bad("c", self.c, "> 0")
        if self.gamma is not None and not self.gamma > 0:
            bad("gamma", self.gamma, "> 0")
        if self.components is not None and not self.components >= 1:
            bad("components", self.components, ">= 1")
        if self.learning_rate is not None and not 0 < self.learning_rate <= 1:
            bad("learning_rate", self.learning_rate, "(0, 1]")
        if self.min_info_gain is not None and not 0 <= self.min_info_gain <= 0.5:
            bad("min_info_gain", self.min_info_gain, "0..0.5")
        if self.min_samples_split is not None and not 0 < self.min_samples_split <= 1:
            bad("min_samples_split", self.min_samples_split, "(0, 1]")
        if self.criterion is not None and self.criterion.strip().lower() not in ("gini", "entropy"):
            bad("criterion", self.criterion, "gini or entropy")
        if self.max_features is not None and self.max_features.strip().lower() not in (
            "auto", "sqrt", "log2", "all", "none"
        ):
            bad("max_features", self.max_features, "auto, sqrt, log2")

    @property
    def effective_seed(self) -> int:
        return int(self.seed) if self.seed is not None else DEFAULT_SEED


def _subset_strategy(max_features: str | None, default: str) -> str:
    if max_features is None:
        return default
    v = max_features.strip().lower()
    return {"auto": "sqrt", "none": "all"}.get(v, v)


def _split_limits(setting: ModelSetting) -> dict[str, float]:
    """Minimum information gain, when the setting gives it.

    The minimum share of rows that a node needs to be split has no counterpart among the
    estimators' parameters; `limit_node_size` applies it to the grown trees.
    """
    return {} if setting.min_info_gain is None else {"minInfoGain": float(setting.min_info_gain)}


def build_estimator(setting: ModelSetting, features_col: str = "features", label: str = LABEL):
    """The Spark ML estimator of a tree-based setting, every given parameter applied."""
    common = dict(featuresCol=features_col, labelCol=label, seed=setting.effective_seed)
    if setting.kind == "decision_tree":
        depth = setting.max_depth if setting.max_depth is not None else 5
        impurity = (setting.criterion or "gini").strip().lower()
        extra = _split_limits(setting)
        strategy = _subset_strategy(setting.max_features, "all")
        if strategy == "all":
            return DecisionTreeClassifier(maxDepth=depth, impurity=impurity, **extra, **common)
        # Per-split feature subsets exist only on forests: one tree, no bootstrap.
        return RandomForestClassifier(numTrees=1, bootstrap=False, maxDepth=depth, impurity=impurity,
                                      featureSubsetStrategy=strategy, **extra, **common)
    if setting.kind == "random_forest":
        return RandomForestClassifier(
            numTrees=setting.num_trees if setting.num_trees is not None else 20,
            maxDepth=setting.max_depth if setting.max_depth is not None else 5,
            impurity=(setting.criterion or "gini").strip().lower(),
            featureSubsetStrategy=_subset_strategy(setting.max_features, "sqrt"),
            **_split_limits(setting),
            **common,
        )
    if setting.kind == "gradient_boosting":
        # Boosted trees fit regression trees to gradients, so `criterion` does not apply.
        return GBTClassifier(
            maxIter=setting.n_estimators if setting.n_estimators is not None else 90,
            maxDepth=setting.max_depth if setting.max_depth is not None else 3,
            stepSize=setting.learning_rate if setting.learning_rate is not None else 0.1,
            featureSubsetStrategy=_subset_strategy(setting.max_features, "all"),
            lossType="logistic",
            **_split_limits(setting),
            **common,
        )
    raise InvalidSetting(f"classifier: {setting.kind} has no tree estimator")


@dataclass
class SizeLimitedTrees:
    """Trees in which a node with fewer training rows than `least` is a leaf.

    `trees` holds the nodes of each tree by number, as a saved Spark model lists them. Scores
    are the mean of the class shares in the leaves a row falls into.
    """

    trees: list[dict[int, Any]]
    least: float
    features: int

    def _is_leaf(self, node: Any) -> bool:
        return node["leftChild"] < 0 or node["rawCount"] < self.least

    def may_grow(self) -> bool:
        """Whether a leaf has enough rows, of both classes, to be split in a deeper tree."""
        return any(
            node["leftChild"] < 0 and node["rawCount"] >= self.least and node["impurity"] > 0
            for tree in self.trees for node in tree.values()
        )

    def _share(self, tree: dict[int, Any], number: int, values: Column) -> Column:
        """Share of class 1 in the leaf that `values` lead to, as one expression."""
        node = tree[number]
        if self._is_leaf(node):
            return F.lit(node["impurityStats"][1] / sum(node["impurityStats"]))
        split = node["split"]
        goes_left = values[split["featureIndex"]] <= F.lit(split["leftCategoriesOrThreshold"][0])
        left, right = (self._share(tree, node[side], values) for side in ("leftChild", "rightChild"))
        return F.when(goes_left, left).otherwise(right)

    def transform(self, df: DataFrame) -> DataFrame:
        shares = [self._share(tree, 0, F.col("_values")) for tree in self.trees]
        chance = sum(shares[1:], shares[0]) / len(shares)
        out = df.withColumn("_values", vector_to_array("features")).withColumn("_chance", chance)
        vector = array_to_vector(F.array(1 - F.col("_chance"), F.col("_chance")))
        return out.withColumn("probability", vector).drop("_values", "_chance")

    @property
    def featureImportances(self) -> DenseVector:
        """Impurity reduction by feature over the nodes that are split, averaged over trees."""
        total = np.zeros(self.features)
        for tree in self.trees:
            own, waiting = np.zeros(self.features), [0]
            while waiting:
                node = tree[waiting.pop()]
                if not self._is_leaf(node):
                    own[node["split"]["featureIndex"]] += node["gain"] * node["rawCount"]
                    waiting += [node["leftChild"], node["rightChild"]]
            total += own / own.sum() if own.sum() > 0 else own
        return DenseVector(total / len(self.trees))


def limit_node_size(model: Any, share: float, rows: int, spark: SparkSession) -> SizeLimitedTrees:
    """The trees of a fitted tree or forest, where only nodes with `share` of the rows are split."""
    trees = []
    for tree in getattr(model, "trees", None) or [model]:
        path = new_table_path(spark, "tree")
        tree.save(path)
        trees.append({r["id"]: r for r in spark.read.parquet(f"{path}/data").collect()})
    return SizeLimitedTrees(trees, share * rows, model.numFeatures)


def fit_size_limited(estimator: Any, data: DataFrame, share: float, rows: int) -> SizeLimitedTrees:
    """Trees of `estimator` fitted on `data`, where only nodes with `share` of the rows are split.

    A tree grown to a smaller depth is the top of a deeper one, and large nodes lie near the
    top. So the depth is doubled, up to the estimator's own, only while a large leaf is left
    that a deeper tree may split.
    """
    deepest = estimator.getMaxDepth()
    depth = min(FIRST_DEPTH, deepest)
    while True:
        model = estimator.copy({estimator.maxDepth: depth}).fit(data)
        limited = limit_node_size(model, share, rows, data.sparkSession)
        if depth == deepest or not limited.may_grow():
            return limited
        depth = min(2 * depth, deepest)


def fit_partitions(rows: int) -> int:
    """Number of partitions for a fit on `rows` rows."""
    small = min(math.ceil(rows / FIT_ROWS_PER_PARTITION), FIT_PARTITIONS)
    return max(1, small, math.ceil(rows / MOST_ROWS_PER_PARTITION))


def deterministic_layout(df: DataFrame, key: str = KEY, rows: int | None = None) -> DataFrame:
    """Hash-partition by key into a row-count-derived number of partitions, sorted by key.

    Spark ML draws bootstrap samples and split candidates per partition, so a fit
    repeats only if partition contents repeat; this layout depends on the rows alone,
    not on how the input happened to be partitioned.
    """
    n = rows if rows is not None else df.count()
    return df.repartition(fit_partitions(n), key).sortWithinPartitions(key)


@contextmanager
def kept_layout(
    train: DataFrame, features: Sequence[str] = tuple(FEATURES), label: str = LABEL, key: str = KEY, rows: int | None = None
) -> Iterator[DataFrame]:
    """Training rows in their `deterministic_layout`, kept while the fits on them last.

    Several classifiers fitted on the same rows, with `laid_out`, share one layout this way.
    """
    columns = train.select(key, *features, F.col(label).cast("double"))
    laid = deterministic_layout(columns, key, rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield laid
    finally:
        laid.unpersist()


@dataclass
class FittedClassifier:
    """A fitted classifier with the feature assembly it was trained with."""

    kind: str
    model: Any
    features: list[str]
    kernel: FourierMap | None = None
    setting: ModelSetting | None = None

    def transform(self, df: DataFrame, missing: str = "error") -> DataFrame:
        """Model output columns added to `df`.

        `missing='error'` fails on a NULL feature; `missing='keep'` scores it as NaN,
        which tree splits send down their right branch (used for untrimmed raw rows
        whose derived bmi is undefined).
        """
        if self.kernel is not None:
            return df.withColumn("margin", signed_margin(self.features, self.kernel, self.model))
        assembler = _assembler(self.features).setHandleInvalid(missing)
        return self.model.transform(assembler.transform(df))

    def score(self, df: DataFrame, key: str = KEY, keep: Sequence[str] = (),
              missing: str = "error") -> DataFrame:
        """(keep..., key, score, prediction): P(class 1) with prediction score > 0.5,
        or for the SVM the signed margin with prediction margin > 0."""
        out = self.transform(df, missing)
        if self.kind == "svm":
            score = F.col("margin")
            threshold = 0.0
        else:
            score = vector_to_array(F.col("probability")).getItem(1)
            threshold = 0.5
        scored = out.select(*keep, key, score.alias("score"))
        pred = F.when(F.col("score") > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
        return scored.select(*keep, key, "score", pred.alias("prediction"))

    def importances(self) -> list[tuple[str, float]]:
        """(feature, normalised impurity-reduction importance); empty for the SVM."""
        if self.kind == "svm":
            return []
        values = self.model.featureImportances.toArray()
        total = float(values.sum())
        if total > 0:
            values = values / total
        return [(f, float(v)) for f, v in zip(self.features, values)]


def assemble_features(df: DataFrame, features: Sequence[str] = tuple(FEATURES),
                      name: str = "features") -> Column:
    """Array of the features as doubles, in order; a NULL feature fails the row, naming it."""
    items = []
    for c in features:
        items.append(
            F.coalesce(
                F.col(c).cast("double"),
                F.raise_error(F.lit(f"feature '{c}' is NULL; fill or drop the row before assembly")),
            )
        )
    return F.array(*items).alias(name)


def _assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def fit_classifier(
    train: DataFrame,
    setting: ModelSetting,
    features: Sequence[str] = tuple(FEATURES),
    label: str = LABEL,
    key: str = KEY,
    laid_out: bool = False,
) -> FittedClassifier:
    """Fit a setting on prepared training rows (key, features, label), repeatably.

    Rows are laid out by key first, so the same rows give the same model however
    the input was partitioned. The layout is kept while the fit lasts, since estimators
    read their input several times. With `laid_out`, rows are taken as they lie, for callers
    that fit on one `kept_layout` or on parts of one `deterministic_layout`. Refuses training rows with a single class.
    """
    features = list(features)
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(label)).alias("classes"),
    ).first()
    if stats["classes"] < 2:
        raise ValueError("training rows hold fewer than two classes; refusing to fit")
    if laid_out:
        return _fit(train.select(key, *features, F.col(label).cast("double")), setting, features, label, stats["n"])
    with kept_layout(train, features, label, key, stats["n"]) as rows:
        return _fit(rows, setting, features, label, stats["n"])


def _fit(rows: DataFrame, setting: ModelSetting, features: list[str], label: str, n: int) -> FittedClassifier:
    """Fit a setting on `n` rows as they lie."""
    if setting.kind == "svm":
        components = setting.components if setting.components is not None else RFF_COMPONENTS
        kernel = fit_fourier_map(rows, features, setting.effective_seed, components, setting.gamma)
        weights = fit_hinge(rows, features, label, kernel, setting.c if setting.c is not None else 1.0, n)
        return FittedClassifier("svm", weights, features, kernel=kernel, setting=setting)
    est = build_estimator(setting, label=label)
    data = _assembler(features).transform(rows)
    if setting.min_samples_split is not None and setting.kind != "gradient_boosting":
        model = fit_size_limited(est, data, setting.min_samples_split, n)
    else:
        model = est.fit(data)
    return FittedClassifier(setting.kind, model, features, setting=setting)
