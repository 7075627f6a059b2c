"""Job-level laws of scoring, risk curves and model settings."""

import os

import pytest
from pyspark.sql import functions as F

from tabrisk.operators.models import InvalidSetting
from tabrisk.plans import model_jobs as MJ
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_risk_curve_shape_and_trend(spark, folder):
    curve = MJ.risk_curve_job(spark, folder).persist()
    per_profile = curve.groupBy("profile_id").agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("lo"),
                                                  F.max("age").alias("hi"))
    assert per_profile.where("n != 26 OR lo != 40 OR hi != 65").count() == 0
    means = {r.age: r.p for r in curve.groupBy("age").agg(F.avg("probability").alias("p")).collect()}
    assert means[65.0] > means[40.0]
    assert curve.where("probability < 0 OR probability > 1").count() == 0


def test_invalid_setting_names_the_field(spark, folder):
    with pytest.raises(InvalidSetting, match="classifier"):
        MJ.train_and_evaluate_job(spark, folder, setting_id=25)
    with pytest.raises(InvalidSetting, match="c"):
        MJ.train_and_evaluate_job(spark, folder, setting_id=27)


def test_train_and_evaluate_row(spark, folder):
    row = MJ.train_and_evaluate_job(spark, folder, setting_id=2).first()
    assert row.classifier == "random_forest"
    assert abs(row.weighted_tpr - row.accuracy) < 1e-15
    # This setting asks for a minimum information gain of 0.27; no split here gains that
    # much, so every tree is a single leaf and the scores carry no ranking.
    assert row.auc == 0.5


@pytest.mark.parametrize("setting_id", [1, 21])
def test_trees_with_a_node_minimum_still_rank_patients(spark, setting_id):
    folder = os.path.join(data_root(), "sf0.01")
    assert MJ.train_and_evaluate_job(spark, folder, setting_id=setting_id).first().auc > 0.65
