"""Odds ratios of a binary outcome from a logistic regression without a penalty."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators.models import _assembler, deterministic_layout
from tabrisk.schema import FEATURES, KEY, LABEL

# Newton steps; a likelihood with a finite maximum needs fewer than ten.
MOST_STEPS = 60
# Half the width of a 95% interval, in standard errors.
INTERVAL = 1.96
TERM_SCHEMA = "term string, coefficient double, std_error double, odds_ratio double, ci_low double, ci_high double"


class NoFiniteMaximum(ValueError):
    """The rows do not settle on one set of finite coefficients."""


def odds_ratios(rows: DataFrame, features: Sequence[str] = tuple(FEATURES), label: str = LABEL, key: str = KEY) -> DataFrame:
    """Coefficient, standard error and odds ratio with its 95% interval of each feature.

    Newton steps sum one small matrix over all rows each, so only that matrix reaches the Spark
    driver. Rows with a missing feature or label are left out. A feature with one value only is
    not part of the model, and its row holds nulls. Raises NoFiniteMaximum if a combination of
    features tells cases from others without error, or if one feature follows from others.
    """
    features = list(features)
    whole = rows.select(key, *[F.col(c).cast("double").alias(c) for c in (*features, label)])
    present = [F.col(c).isNotNull() & ~F.isnan(c) for c in (*features, label)]
    for condition in present:
        whole = whole.where(condition)
    spans = whole.agg(F.count(F.lit(1)).alias("n"), *[(F.min(c) < F.max(c)).alias(c) for c in (*features, label)]).first()
    if not spans[label]:
        raise NoFiniteMaximum("the rows hold fewer than two classes")
    varying = [c for c in features if spans[c]]
    data = _assembler(varying).transform(deterministic_layout(whole, key, spans["n"])).select("features", label).persist()
    try:
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol=label, maxIter=MOST_STEPS, tol=1e-10
        ).fit(data)
        errors = model.summary.coefficientStandardErrors
        settled = model.summary.numIterations < MOST_STEPS
    except (PySparkException, Py4JJavaError) as err:
        raise NoFiniteMaximum("one feature follows from others, or features foretell the label") from err
    finally:
        data.unpersist()
    if not settled:
        raise NoFiniteMaximum("features tell the classes apart without error, so a coefficient has no limit")
    found = dict(zip([*varying, "intercept"], zip([*model.coefficients, model.intercept], errors)))
    table = []
    for term in ["intercept", *features]:
        if term not in found:
            table.append((term, None, None, None, None, None))
            continue
        b, error = map(float, found[term])
        low, ratio, high = (float(np.exp(b + side * INTERVAL * error)) for side in (-1, 0, 1))
        table.append((term, b, error, ratio, low, high))
    return rows.sparkSession.createDataFrame(table, TERM_SCHEMA)
