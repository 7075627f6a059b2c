"""Repeated trimming against a brute-force implementation of the same definition."""

import datetime
import math
import os
from fractions import Fraction

import numpy as np

from tabrisk.operators import cleaning, versions
from tabrisk.operators.cleaning import trim_outliers, trim_until_stable
from tabrisk.plans import cleaning_jobs, inputs
from tabrisk.schema import CHECKUP_SCHEMA, KEY, TRIMMED_RAW, VERSION_ORDER
from tests.conftest import data_root


def lower_quantile(values, q):
    ordered = np.sort(values)
    k = math.ceil(Fraction(repr(q)) * len(ordered))
    return ordered[k - 1]


def brute_force(pdf):
    passes = 0
    while True:
        passes += 1
        keep = np.ones(len(pdf), dtype=bool)
        for c in TRIMMED_RAW:
            col = pdf[c].to_numpy(dtype=float)
            present = ~np.isnan(col)
            lo, hi = lower_quantile(col[present], 0.025), lower_quantile(col[present], 0.975)
            keep &= present & (col >= lo) & (col <= hi)
        if keep.all():
            return set(pdf[KEY]), passes
        pdf = pdf[keep]


def test_matches_brute_force(spark):
    cur = inputs.current_table(spark, os.path.join(data_root(), "sf0.001")).select(KEY, *TRIMMED_RAW)
    survivors, passes = trim_until_stable(cur, TRIMMED_RAW)
    want, want_passes = brute_force(cur.toPandas().astype({c: float for c in TRIMMED_RAW}))
    assert {r[KEY] for r in survivors.select(KEY).collect()} == want
    assert passes == want_passes
    once = {r[KEY] for r in trim_outliers(cur, TRIMMED_RAW).select(KEY).collect()}
    assert want <= once
    assert trim_outliers(survivors, TRIMMED_RAW).count() == survivors.count()


def test_current_versions_are_picked_with_the_trimmed_columns_alone(spark, tmp_path, monkeypatch):
    def row(record, height, day):
        own = {"record_id": record, "height": height, "received_at": datetime.datetime(2024, 1, day), "source_file": "a", "line_no": day}
        return tuple(own.get(c) for c in CHECKUP_SCHEMA.names)

    rows = [row(1, 170, 1), row(1, 171, 2), row(2, 160, 3)]
    spark.createDataFrame(rows, CHECKUP_SCHEMA).write.parquet(f"{tmp_path}/checkups.parquet")
    seen, pick = [], versions.current_versions

    def noted(df, *args):
        seen.append(set(df.columns))
        return pick(df, *args)

    monkeypatch.setattr(versions, "current_versions", noted)
    monkeypatch.setattr(cleaning, "trim_until_stable", lambda df, columns: (df, len(df.select("height").distinct().collect())))
    out = cleaning_jobs.trim_until_stable_job(spark, str(tmp_path))
    assert sorted(map(tuple, out.collect())) == [(1, 2), (2, 2)]
    assert seen == [{KEY, *TRIMMED_RAW, *VERSION_ORDER}]
