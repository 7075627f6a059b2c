"""Odds ratios, paired runs, tests in time order and retraining."""

import os

import numpy as np
import pandas as pd
import pytest
from tabrisk.operators.odds import NoFiniteMaximum, odds_ratios


def newton(x, y):
    """Coefficients and standard errors by Newton steps on the whole matrix, intercept first."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        hessian = (x * (p * (1 - p))[:, None]).T @ x
        b += np.linalg.solve(hessian, x.T @ (y - p))
    return b, np.sqrt(np.diag(np.linalg.inv(hessian)))


def frame(spark, **columns):
    return spark.createDataFrame(pd.DataFrame({"record_id": range(len(columns["y"])), **columns}))


def test_odds_without_a_finite_maximum(spark):
    rng = np.random.default_rng(1)
    a, y = rng.normal(size=200), rng.integers(0, 2, 200)
    same = frame(spark, a=a, b=np.full(200, 3.0), y=y)
    row = odds_ratios(same, ["a", "b"], "y").where("term = 'b'").first()
    assert row["coefficient"] is None and row["ci_low"] is None
    for rows in (
        frame(spark, a=a, b=rng.normal(size=200), y=(a > 0).astype(int)),
        frame(spark, a=a, b=2 * a + 1, y=y),
        frame(spark, a=a, b=np.where(y == 1, rng.integers(0, 2, 200), 0), y=y),
        frame(spark, a=a, b=a, y=np.zeros(200, int)),
    ):
        with pytest.raises(NoFiniteMaximum):
            odds_ratios(rows, ["a", "b"], "y")
