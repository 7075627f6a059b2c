"""Boosted trees, the kernel SVM and the comparison of settings, as jobs over a small table."""

import glob

import pytest
from pyspark.sql import functions as F

from tabrisk.operators import metrics, models
from tabrisk.operators.models import InvalidSetting, ModelSetting, fit_classifier
from tabrisk.plans import inputs
from tabrisk.plans import model_jobs as MJ
from tabrisk.schema import FEATURES, KEY, LABEL
from tabrisk.session import shared_dir


def auc(scored, spark, folder):
    labels = inputs.prepared_table(spark, folder)[0].select("record_id", F.col("cardio").alias("label"))
    return metrics.roc_auc(scored.join(labels, "record_id").withColumn("run_id", F.lit(1))).first()["auc"]


def test_boosted_trees_rank_repeat_and_report_importances(spark, small_dir):
    setting = ModelSetting("gradient_boosting", n_estimators=8)
    before = set(glob.glob(f"{shared_dir(spark)[5:]}/tables/boosting_importances-*"))
    first = MJ.gradient_boosting_job(spark, small_dir, setting)
    written = set(glob.glob(f"{shared_dir(spark)[5:]}/tables/boosting_importances-*")) - before
    shares = {r["feature"]: r["importance"] for r in spark.read.parquet(written.pop()).collect()}
    assert abs(sum(shares.values()) - 1) < 1e-9 and max(shares, key=shares.get) in ("age", "mean_ap")
    assert auc(first, spark, small_dir) > 0.6
    assert sorted(first.collect()) == sorted(MJ.gradient_boosting_job(spark, small_dir, setting).collect())


def test_kernel_width_and_components_reach_the_svm(spark, small_dir):
    def note(**options):
        return MJ.rbf_svm_job(spark, small_dir, ModelSetting("svm", **options)).schema["score"].metadata

    own = note(gamma=0.37, components=16)
    assert (own["gamma"], own["components"]) == (0.37, 16)
    assert note(components=8)["gamma"] not in (None, 0.37)
    with pytest.raises(InvalidSetting, match="gamma"):
        ModelSetting("svm", gamma=-1.0).validate()


def test_one_row_per_valid_setting(spark, small_dir, monkeypatch):
    table = inputs.model_settings(spark, small_dir)
    few = table.where("setting_id in (1, 2, 3, 25, 26, 27)")
    monkeypatch.setattr(inputs, "model_settings", lambda *_: few)
    valid = []
    for row in few.collect():
        try:
            ModelSetting.from_row(row.asDict())
            valid.append(row["setting_id"])
        except InvalidSetting:
            pass
    rows = MJ.compare_models_job(spark, small_dir).collect()
    assert sorted(r["setting_id"] for r in rows) == sorted(valid) and 0 < len(valid) < 6
    assert len({r["test_rows"] for r in rows}) == 1


@pytest.mark.parametrize("job", [MJ.compare_models_job, MJ.importances_by_model_job])
def test_settings_share_one_layout_of_the_training_rows(spark, monkeypatch, job):
    values = [(F.xxhash64(F.lit(f), "id") % 50).cast("double").alias(f) for f in FEATURES]
    split = spark.range(600).select(
        F.col("id").alias(KEY), *values, (F.xxhash64("id") % 2 == 0).cast("double").alias(LABEL),
        F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("side"),
    )
    settings = [(1, ModelSetting("decision_tree")), (2, ModelSetting("random_forest", num_trees=3)), (3, ModelSetting("decision_tree", max_depth=2))]
    alone = [(n, f, v) for n, s in settings for f, v in fit_classifier(split.where("side = 'train'"), s).importances()]
    made, layout = [], models.deterministic_layout
    monkeypatch.setattr(models, "deterministic_layout", lambda *args, **named: made.append(1) or layout(*args, **named))
    monkeypatch.setattr(MJ, "split_prepared", lambda *_: (split, None))
    monkeypatch.setattr(MJ, "_valid_settings", lambda *_, **__: settings)
    rows = [tuple(r) for r in job(spark, "").collect()]
    assert len(made) == 1 and [r[0] for r in rows] == [r[0] for r in (alone if job is MJ.importances_by_model_job else settings)]
    if job is MJ.importances_by_model_job:
        assert rows == alone
