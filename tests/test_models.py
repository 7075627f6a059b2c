"""Classifiers: settings validation, parameters reaching estimators, repeatability, the RBF case."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabrisk.operators import metrics
from tabrisk.operators.models import (
    InvalidSetting,
    ModelSetting,
    assemble_features,
    build_estimator,
    deterministic_layout,
    fit_classifier,
    limit_node_size,
)
from tabrisk.operators.svm import fit_fourier_map, fit_hinge, hinge_sums


def auc_of(scored, label="cardio"):
    df = scored.select(F.lit(1).alias("run_id"), F.col(label).alias("label"), "score", "prediction")
    return metrics.roc_auc(df).first().auc


def test_settings_validation():
    ok = ModelSetting.from_row({"classifier": "  RANDOM forest ", "num_trees": 12, "max_depth": 4})
    assert ok.kind == "random_forest"
    for row, field in [
        ({"classifier": "KNN"}, "classifier"),
        ({"classifier": "svm", "c": 0.0}, "c"),
        ({"classifier": "random forest", "num_trees": 0}, "num_trees"),
        ({"classifier": "decision tree", "max_depth": 40}, "max_depth"),
        ({"classifier": "gradient boosting", "n_estimators": 0}, "n_estimators"),
    ]:
        with pytest.raises(InvalidSetting, match=field):
            ModelSetting.from_row(row)


def test_parameters_reach_estimators(spark):
    rf = build_estimator(ModelSetting("random_forest", num_trees=17, max_depth=7, criterion="entropy",
                                      max_features="log2", min_info_gain=0.25,
                                      seed=5))
    assert (rf.getNumTrees(), rf.getMaxDepth(), rf.getImpurity(), rf.getFeatureSubsetStrategy(),
            rf.getMinInfoGain(), rf.getSeed()) == (
        17, 7, "entropy", "log2", 0.25, 5)
    gb = build_estimator(ModelSetting("gradient_boosting", n_estimators=33, max_depth=4, learning_rate=0.05,
                                      max_features="sqrt", min_info_gain=0.01))
    assert (gb.getMaxIter(), gb.getMaxDepth(), gb.getStepSize(), gb.getFeatureSubsetStrategy(),
            gb.getMinInfoGain()) == (33, 4, 0.05, "sqrt", 0.01)
    dt = build_estimator(ModelSetting("decision_tree", max_depth=9, criterion="entropy"))
    assert (dt.getMaxDepth(), dt.getImpurity()) == (9, "entropy")
    sub = build_estimator(ModelSetting("decision_tree", max_features="auto"))
    assert sub.getNumTrees() == 1 and not sub.getBootstrap() and sub.getFeatureSubsetStrategy() == "sqrt"


@pytest.mark.parametrize("share, leaves", [(0.39, 3), (0.41, 2)])
def test_only_large_enough_nodes_are_split(spark, share, leaves):
    # 60 rows have x = 0 and no label; of the 40 others, half have x = 1 and most of those with
    # x = 2 have no label either. So the first split leaves a node of 40 rows to be split again.
    rows = [(i, 0.0 if i < 60 else 1.0 if i < 80 else 2.0, float(60 <= i < 88)) for i in range(100)]
    train = spark.createDataFrame(rows, "k int, x double, y double")
    setting = ModelSetting("decision_tree", max_depth=4, min_samples_split=share)
    fitted = fit_classifier(train, setting, features=["x"], label="y", key="k")
    scores = {r.k: r.score for r in fitted.score(train, key="k").collect()}
    assert len(set(scores.values())) == leaves
    assert fitted.importances() == [("x", 1.0)]


def test_size_limited_trees_are_not_grown_below_their_large_nodes(spark):
    # Made-up rows whose label hardly depends on x and z, so that a tree of depth 12 has hundreds of nodes.
    draw = random.Random(5)
    points = [(i, draw.random(), draw.random()) for i in range(2000)]
    train = spark.createDataFrame([(i, x, z, float(draw.random() < 0.2 + 0.6 * x)) for i, x, z in points], "k int, x double, z double, y double")
    setting = ModelSetting("decision_tree", max_depth=12, min_samples_split=0.3)
    fitted = fit_classifier(train, setting, features=["x", "z"], label="y", key="k")
    assert len(fitted.model.trees[0]) < 2**6
    data = VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(deterministic_layout(train, "k"))
    deep = limit_node_size(build_estimator(setting, label="y").fit(data), 0.3, 2000, spark)
    assert len(deep.trees[0]) > 2**7
    scores = fitted.score(train, key="k").collect()
    fitted.model = deep
    assert sorted(scores) == sorted(fitted.score(train, key="k").collect())


def test_partitions_of_a_fit_grow_instead_of_their_number(spark):
    rows = spark.range(10).withColumnRenamed("id", "record_id")
    partitions = [deterministic_layout(rows, rows=n).rdd.getNumPartitions() for n in (20_000, 60_000, 10_000_000, 90_000_000)]
    assert partitions == [1, 3, 24, 90]


def test_a_fit_computes_its_rows_only_twice(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    # Made-up rows: one pass counts them and their classes, one lays them out.
    rows = spark.range(500).selectExpr("id AS k", "id % 17 / 1D AS x", "id % 2 / 1D AS y")
    train = rows.mapInPandas(count, rows.schema)
    fit_classifier(train, ModelSetting("random_forest", num_trees=3), features=["x"], label="y", key="k")
    assert computed.value == 1000


def test_null_feature_fails_naming_it(spark):
    df = spark.createDataFrame([(1, 1.0, None)], "record_id long, age double, bmi double")
    with pytest.raises(Exception, match="bmi"):
        df.select(assemble_features(df, ["age", "bmi"])).collect()


def test_one_class_training_is_refused(spark):
    # Made-up rows that all carry the condition.
    df = spark.createDataFrame([(i, float(i), 1.0) for i in range(20)], "record_id long, age double, cardio double")
    with pytest.raises(ValueError):
        fit_classifier(df, ModelSetting("decision_tree"), features=["age"])


def test_svm_finds_the_least_hinge_loss_in_few_passes(spark):
    # Made-up rows whose label is noisy, so that many lie on the wrong side.
    draw = random.Random(3)
    points = [(draw.random(), draw.random()) for _ in range(3000)]
    rows = [(x, z, float(draw.random() < (0.8 if x * z > 0.25 else 0.3))) for x, z in points]
    train = spark.createDataFrame(rows, "x double, z double, y double").coalesce(2).persist()
    tracker = spark.sparkContext.statusTracker()
    kernel = fit_fourier_map(train, ["x", "z"], 1, 32)
    spark.sparkContext.setJobGroup("svm fit", "counted by the test")
    weights = fit_hinge(train, ["x", "z"], "y", kernel, 1.0, 3000)
    spark.sparkContext.setJobGroup("other", "not counted")
    assert len(tracker.getJobIdsForGroup("svm fit")) <= 30

    expand = kernel.function()
    data = [(expand(np.array([[x, z]]))[0, :-1].tolist(), y) for x, z, y in rows]
    vectors = spark.createDataFrame(data, "v array<double>, y double").select(array_to_vector("v").alias("v"), "y")
    own = LinearSVC(featuresCol="v", labelCol="y", regParam=1 / 3000, standardization=False, maxIter=200).fit(vectors)
    other = np.append(own.coefficients.toArray(), own.intercept)

    def loss(w):
        return hinge_sums(train, ["x", "z"], "y", kernel, w, 1e-9)[0] / 3000 + w[:-1] @ w[:-1] / 6000

    assert loss(weights) < loss(other) + 0.002
