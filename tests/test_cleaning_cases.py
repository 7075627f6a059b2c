"""Cleaning operators on small hand-made columns."""

import math

import pytest

from tabrisk.operators.cleaning import fit_cleaning, impute_median, range_filter, trim_outliers
from tabrisk.operators.quantiles import approx_quantiles, exact_quantiles


def test_lower_median_fills_null_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 8.0), (5, None), (6, float("nan"))],
                               "k long, x double")
    got = {r.k: r.x for r in impute_median(df, ["x"]).collect()}
    assert got[5] == 2.0 and got[6] == 2.0 and got[4] == 8.0


def test_all_missing_column_is_an_error_naming_it(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, blank_col int")
    with pytest.raises(ValueError, match="blank_col"):
        impute_median(df, ["blank_col"])


def test_range_filter_bounds_null_and_nan(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, None), (4, float("nan")), (5, 20.5)], "k long, x double")
    kept = sorted(r.k for r in range_filter(df, {"x": (10.0, 20.0)}).collect())
    assert kept == [1, 2]


def test_quantiles_are_lower_and_values_of_the_column(spark):
    rows = [(i, float(v)) for i, v in enumerate([5, 1, 3, 3, 9, 7, 2, 8, 6, 4])]
    df = spark.createDataFrame(rows, "k long, x double")
    q = exact_quantiles(df, ["x"], {"lo": 0.25, "mid": 0.5, "hi": 0.975}).first()
    # sorted: 1 2 3 3 4 5 6 7 8 9 -> ranks ceil(2.5)=3, 5, ceil(9.75)=10
    assert (q.lo, q.mid, q.hi) == (3.0, 4.0, 9.0)


def test_approx_quantiles_within_rank_error(spark):
    n = 20000
    df = spark.range(n).selectExpr("id as k", "cast((id * 7919) % 20011 as double) as x")
    q = approx_quantiles(df, ["x"], {"lo": 0.025, "hi": 0.975}, relative_error=0.005).first()
    values = sorted(float((i * 7919) % 20011) for i in range(n))
    for v, p in ((q.lo, 0.025), (q.hi, 0.975)):
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_trim_bounds_come_from_untrimmed_input(spark):
    rows = [(i, float(i), float(100 - i)) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    params = fit_cleaning(df, [], ["a", "b"])
    assert params.bounds["a"] == (3.0, 98.0) and params.bounds["b"] == (2.0, 97.0)
    kept = trim_outliers(df, ["b", "a"]).count()
    assert kept == trim_outliers(df, ["a", "b"]).count() == 96


def test_filled_bounds_count_the_fill_value(spark):
    # 90 values 1..90 and 10 missing: the median 45 appears 11 times after filling.
    rows = [(i, float(i) if i <= 90 else None) for i in range(1, 101)]
    df = spark.createDataFrame(rows, "k long, x double")
    params = fit_cleaning(df, ["x"], ["x"], low_q=0.5, high_q=0.5)
    assert params.fills["x"] == 45.0
    assert params.bounds["x"] == (45.0, 45.0)
    assert not math.isnan(params.fills["x"])
