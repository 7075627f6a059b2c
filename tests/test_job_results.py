"""Results of jobs that SQL does not state, against the jobs and definitions they build on."""

import os

import numpy as np
import pytest

from tabrisk.plans import cleaning_jobs, intake_jobs, model_jobs
from tabrisk.schema import FEATURES, TRIMMED_RAW
from tabrisk.streaming import jobs as stream_jobs
from tests.compare import assert_matches_sql, canonical
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_site_counts(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(stream_jobs.stream_daily_site_counts_job(spark, d), "stream_daily_site_counts", d)


def test_approximate_trimming_keeps_the_inner_rows_and_drops_the_outer(spark, small_dir):
    current = cleaning_jobs.current_checkups(spark, small_dir).toPandas().set_index("record_id")
    kept = set(r["record_id"] for r in cleaning_jobs.approx_trim_outliers_job(spark, small_dir).collect())
    inner = outside = np.zeros(len(current), bool)
    inner = ~inner
    for c in TRIMMED_RAW:
        x = current[c].to_numpy(float)
        known = np.sort(x[~np.isnan(x)])
        below, upto = np.searchsorted(known, x, "left") / len(known), np.searchsorted(known, x, "right") / len(known)
        inner = inner & ~np.isnan(x) & (upto > 0.035) & (below < 0.965)
        outside = outside | np.isnan(x) | (upto < 0.015) | (below > 0.985)
    assert set(current.index[inner]) <= kept
    assert kept.isdisjoint(current.index[outside])
    assert 0 < inner.sum() < len(current) and outside.any()


def test_approximate_preparation_is_close_to_the_exact_one(spark, small_dir):
    exact = {r["record_id"]: r for r in cleaning_jobs.prepare_patients_job(spark, small_dir).collect()}
    rough = {r["record_id"]: r for r in cleaning_jobs.approx_prepare_patients_job(spark, small_dir).collect()}
    # Each of five columns may move both of its bounds by a hundredth of the rows.
    assert len(exact.keys() ^ rough.keys()) <= 0.1 * len(exact)
    current = cleaning_jobs.current_checkups(spark, small_dir).drop("examined_at").dropna()
    complete = {r["record_id"] for r in current.select("record_id").collect()}
    both = exact.keys() & rough.keys() & complete
    assert both and all(exact[k] == rough[k] for k in both)


def test_delivered_lines_are_filled_and_derived(spark, small_dir):
    rows = intake_jobs.load_patient_file_job(spark, small_dir).toPandas()
    fills = {r["column_name"]: r["fill"] for r in cleaning_jobs.cleaning_params_job(spark, small_dir).collect()}
    rows["age"] = (rows["age"] / 365.25).round()
    rows["height_m"] = (rows["height"] / 100).round(2)
    for c, fill in fills.items():
        rows[c] = rows[c].astype(float).fillna(fill)
    rows["bmi"] = rows["weight"] / rows["height_m"].where(rows["height_m"] != 0) ** 2
    rows["mean_ap"] = (2 * rows["ap_lo"] + rows["ap_hi"]) / 3
    key = ["source_file", "line_no", "record_id"]
    got = model_jobs.apply_cleaning_params_job(spark, small_dir).toPandas().sort_values(key)
    want = rows.sort_values(key)
    assert got[key].values.tolist() == want[key].values.tolist()
    assert np.allclose(got[FEATURES].to_numpy(float), want[FEATURES].to_numpy(float), equal_nan=True)


def test_streamed_scores_equal_those_of_one_batch(spark, small_dir):
    model, _ = model_jobs.default_forest(spark, small_dir)
    keep = ["source_file", "line_no"]
    want = model.score(model_jobs.apply_cleaning_params_job(spark, small_dir), keep=keep, missing="keep")
    got = stream_jobs.stream_score_intake_job(spark, small_dir)
    assert got.columns == [*keep, "record_id", "probability", "prediction"]
    assert canonical(got.collect()) == canonical(want.collect())
