"""Regression tests for deliberate behaviour: profile units, sweeps, untrimmed flags, column order."""

import os

import pytest
from pyspark.sql import functions as F

from tabrisk.operators.cleaning import apply_preparation, convert_units, derive_measures, prepare_patients
from tabrisk.operators.models import ModelSetting, fit_classifier
from tabrisk.operators.scenarios import expand_scenarios
from tabrisk.plans import inputs
from tabrisk.schema import FEATURES, RAW_FEATURES
from tests.conftest import data_root


def profile(spark):
    # A made-up profile: 52 years (18,993 days), 171 cm, 78.5 kg, 128/82 mmHg.
    row = (7, 18993, 2, 171, 78.5, 128, 82, 2, 1, 1, 0, 1)
    schema = "profile_id long, " + ", ".join(
        f"{c} {'double' if c == 'weight' else 'int'}" for c in RAW_FEATURES
    )
    return spark.createDataFrame([row], schema)


def test_profile_bmi_uses_metres(spark):
    prepared = derive_measures(convert_units(profile(spark))).first()
    assert prepared.age == 52.0
    assert abs(prepared.bmi - 78.5 / (1.71 * 1.71)) < 1e-12
    assert abs(prepared.bmi - 26.846) < 1e-3
    assert abs(prepared.mean_ap - 97.3333) < 1e-3


def test_sweep_keeps_measures_and_moves_age(spark):
    prepared = derive_measures(convert_units(profile(spark))).select(
        "profile_id", *FEATURES, "weight", "height_m", "ap_hi", "ap_lo")
    grid = spark.createDataFrame([("age", "offset", float(v)) for v in range(26)],
                                 "column_name string, mode string, value double")
    rows = expand_scenarios(prepared, grid).collect()
    assert sorted(r.age for r in rows) == [52.0 + v for v in range(26)]
    assert all(abs(r.bmi - 26.846) < 1e-3 for r in rows)


def test_rare_flag_survives_preparation(spark):
    # The label and flags are never trimmed by the default preparation.
    cur = inputs.current_table(spark, os.path.join(data_root(), "sf0.001"))
    prepared, params = prepare_patients(cur)
    assert set(params.bounds) == {"age", "height_m", "weight", "ap_hi", "ap_lo"}
    alco_rate = prepared.agg(F.avg("alco")).first()[0]
    assert alco_rate > 0


def test_scoring_ignores_column_order(spark):
    cur = inputs.current_table(spark, os.path.join(data_root(), "sf0.001"))
    prepared, params = prepare_patients(cur)
    model = fit_classifier(prepared, ModelSetting("decision_tree"))
    rows = apply_preparation(cur, params)
    a = {r.record_id: r.score for r in model.score(rows, missing="keep").collect()}
    shuffled = rows.select(*reversed(rows.columns))
    b = {r.record_id: r.score for r in model.score(shuffled, missing="keep").collect()}
    assert a == b and len(a) == cur.count()


@pytest.mark.parametrize("parts", [2, 5])
def test_score_rows_every_record_once(spark, parts):
    cur = inputs.current_table(spark, os.path.join(data_root(), "sf0.001")).repartition(parts)
    _, params = prepare_patients(cur)
    rows = apply_preparation(cur, params)
    assert rows.count() == cur.count()
    assert rows.where(F.col("record_id").isNull()).count() == 0
