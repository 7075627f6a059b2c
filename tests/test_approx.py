"""Approximate medians and bounds stay within their stated rank errors."""

import os

import pytest
from pyspark.sql import functions as F

from tabrisk.functions.units import nan_to_null
from tabrisk.operators.cleaning import fit_cleaning
from tabrisk.operators.quantiles import approx_quantiles
from tabrisk.plans import inputs
from tabrisk.schema import RAW_COLUMNS, RAW_FEATURES
from tests.conftest import data_root


@pytest.fixture(scope="module")
def current(spark):
    return inputs.current_table(spark, os.path.join(data_root(), "sf0.01")).persist()


def rank_bounds(df, column, value):
    x = nan_to_null(F.col(column).cast("double"))
    r = df.agg(F.count(x).alias("n"), F.count_if(x < value).alias("lt"), F.count_if(x <= value).alias("le")).first()
    return r.n, r.lt, r.le


def test_approx_medians_within_a_thousandth(current):
    params = fit_cleaning(current, RAW_FEATURES, [], exact=False)
    for c, m in params.fills.items():
        n, lt, le = rank_bounds(current, c, m)
        assert lt <= 0.501 * n and le >= 0.499 * n, c
        assert current.where(nan_to_null(F.col(c).cast("double")) == m).count() > 0, c


def test_approx_quantiles_within_a_hundredth(current):
    q = approx_quantiles(current, RAW_COLUMNS, {"lo": 0.025, "hi": 0.975}, relative_error=0.005)
    for row in q.collect():
        for v, p in ((row.lo, 0.025), (row.hi, 0.975)):
            n, lt, le = rank_bounds(current, row.column_name, v)
            assert lt <= (p + 0.01) * n and le >= (p - 0.01) * n, row.column_name
