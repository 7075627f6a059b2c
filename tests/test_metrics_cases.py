"""Metric operators on hand-computed rows, and the bucketed running sums against one window."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tabrisk.operators import metrics

# Eight made-up scored rows (score, label); prediction is score > 0.5.
EIGHT = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.6, 1.0), (0.5, 1.0), (0.4, 0.0), (0.4, 1.0), (0.1, 0.0)]


@pytest.fixture(scope="module")
def eight(spark):
    rows = [(7, i, lab, s, 1.0 if s > 0.5 else 0.0) for i, (s, lab) in enumerate(EIGHT)]
    return spark.createDataFrame(rows, "run_id long, record_id long, label double, score double, prediction double")


def close(a, b):
    return abs(a - float(b)) < 1e-12


def test_counts_and_rates(eight):
    row = metrics.rate_metrics(metrics.confusion_counts(eight)).first()
    assert (row.tn, row.fp, row.fn, row.tp) == (2, 1, 2, 3)
    assert close(row.accuracy, Fraction(5, 8))
    assert close(row.weighted_tpr, Fraction(5, 8))
    assert close(row.f1_binary, Fraction(2, 3))
    assert close(row.f1_weighted, Fraction(53, 84))
    assert close(row.weighted_fpr, Fraction(43, 120))


def test_auc(eight):
    assert close(metrics.roc_auc(eight).first().auc, Fraction(11, 15))


def test_roc_points_and_thinning(eight):
    pts = sorted(((r.threshold, r.fp, r.tp) for r in metrics.roc_curve(eight).collect()), reverse=True)
    assert pts == [(float("inf"), 0, 0), (0.9, 0, 1), (0.8, 1, 2), (0.6, 1, 3), (0.5, 1, 4),
                   (0.4, 2, 5), (0.1, 3, 5)]
    thin = {r.threshold for r in metrics.roc_curve(eight, thinned=True).collect()}
    assert thin == {float("inf"), 0.9, 0.8, 0.5, 0.4, 0.1}


def test_all_scores_equal_gives_half(spark):
    rows = [(1, i, float(i % 2), 0.3, 0.0) for i in range(10)]
    df = spark.createDataFrame(rows, "run_id long, record_id long, label double, score double, prediction double")
    assert close(metrics.roc_auc(df).first().auc, Fraction(1, 2))


def test_one_class_has_no_auc(spark):
    rows = [(1, i, 1.0, i / 10, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "run_id long, record_id long, label double, score double, prediction double")
    assert metrics.roc_auc(df).first().auc is None
    cm = metrics.confusion_matrix(metrics.confusion_counts(df)).collect()
    assert len(cm) == 4 and sum(r.n for r in cm) == 5


def test_bucketed_running_sums_match_single_window(spark):
    # Three runs, many tied scores: buckets of at most 7 distinct scores must give
    # the same curve and area as one window per run.
    rows = []
    for run in (1, 2, 3):
        for i in range(400):
            s = round(((i * 37 + run * 11) % 97) / 97, 3)
            rows.append((run, i, float((i * 7 + run) % 3 == 0), s, float(s > 0.5)))
    df = spark.createDataFrame(rows, "run_id long, record_id long, label double, score double, prediction double")
    one = sorted(metrics.roc_curve(df, thinned=True).collect())
    many = sorted(metrics.roc_curve(df, thinned=True, rows_per_bucket=7).collect())
    assert one == many
    a1 = {r.run_id: r.auc for r in metrics.roc_auc(df).collect()}
    a2 = {r.run_id: r.auc for r in metrics.roc_auc(df, rows_per_bucket=7).collect()}
    assert a1.keys() == a2.keys() and all(a1[k] is not None for k in a1)
    assert all(abs(a1[k] - a2[k]) < 1e-12 for k in a1)


def test_weighted_rows_equal_repeated_rows(spark, eight):
    doubled = eight.unionByName(eight)
    grouped = eight.withColumn("w", F.lit(2))
    m1 = metrics.metrics_table(doubled).first()
    m2 = metrics.metrics_table(grouped, weight="w").first()
    assert m1 == m2
