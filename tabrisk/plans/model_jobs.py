"""Jobs that split, fit, score and compare classifiers on the prepared table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tabrisk.operators import metrics
from tabrisk.operators.cleaning import CleaningParams, apply_preparation
from tabrisk.operators.models import (
    FittedClassifier,
    InvalidSetting,
    ModelSetting,
    assemble_features,
    fit_classifier,
    kept_layout,
)
from tabrisk.operators.scenarios import SWEEPABLE, expand_scenarios
from tabrisk.operators.split import exact_split, fold_assignment, random_split
from tabrisk.operators.tuning import cross_validated_search, forest_grid
from tabrisk.plans import inputs
from tabrisk.plans.scenario_jobs import prepared_profile_rows
from tabrisk.schema import FEATURES, KEY, LABEL
from tabrisk.session import materialize
from tabrisk.sources import intake
from tabrisk.sources.profiles import scenario_values

SPLIT_SEED = 42
FOLD_SEED = 42
GRID_SEED = 2024
# Whole-year ages of the risk curve.
CURVE_AGES = (40, 65)

IMPORTANCE_SCHEMA = StructType([StructField("feature", StringType()), StructField("importance", DoubleType())])
EVAL_COLUMNS = ["setting_id", "classifier", "test_rows", "accuracy", "f1_binary", "f1_weighted",
                "weighted_tpr", "weighted_fpr", "auc"]


def split_prepared(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
    """Prepared rows with their side, written once; and the cleaning parameters."""
    prepared, params = inputs.prepared_table(spark, data_dir)
    return materialize(random_split(prepared, KEY, seed), "prepared_split"), params


def random_split_job(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return random_split(prepared, KEY, seed).select(KEY, "side")


def exact_split_job(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return exact_split(prepared.select(KEY), KEY, seed)


def fold_assignment_job(spark: SparkSession, data_dir: str, seed: int = FOLD_SEED) -> DataFrame:
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return fold_assignment(prepared.select(KEY), KEY, seed)


def assemble_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return prepared.select(KEY, assemble_features(prepared, FEATURES), F.col(LABEL))


def _fit_and_score_test(spark: SparkSession, data_dir: str, setting: ModelSetting) -> tuple[FittedClassifier, DataFrame]:
    split, _ = split_prepared(spark, data_dir)
    fitted = fit_classifier(split.where(F.col("side") == "train"), setting)
    return fitted, fitted.score(split.where(F.col("side") == "test"))


def decision_tree_job(spark: SparkSession, data_dir: str, setting: ModelSetting | None = None) -> DataFrame:
    """Single tree (gini, depth 5, all features per split) scored on the test side."""
    return _fit_and_score_test(spark, data_dir, setting or ModelSetting("decision_tree"))[1]


def random_forest_job(spark: SparkSession, data_dir: str, setting: ModelSetting | None = None) -> DataFrame:
    """Seeded forest (20 trees, depth 5, sqrt features per split) scored on the test side."""
    return _fit_and_score_test(spark, data_dir, setting or ModelSetting("random_forest"))[1]


def gradient_boosting_job(spark: SparkSession, data_dir: str, setting: ModelSetting | None = None) -> DataFrame:
    """Boosted trees (90 rounds, depth 3, rate 0.1, logistic loss) scored on the test side.

    The importances of the features are written as a table beside the scores.
    """
    fitted, scored = _fit_and_score_test(spark, data_dir, setting or ModelSetting("gradient_boosting"))
    materialize(spark.createDataFrame(fitted.importances(), IMPORTANCE_SCHEMA), "boosting_importances")
    return scored


def rbf_svm_job(spark: SparkSession, data_dir: str, setting: ModelSetting | None = None) -> DataFrame:
    """RBF-kernel SVM, approximated by random Fourier features; score is the signed margin.

    The `score` column's metadata states the approximation.
    """
    fitted, scored = _fit_and_score_test(spark, data_dir, setting or ModelSetting("svm"))
    note = {
        "kernel": "rbf",
        "approximation": "random Fourier features",
        "components": fitted.kernel.components,
        "gamma": fitted.kernel.gamma,
    }
    return scored.select(KEY, F.col("score").alias("score", metadata=note), "prediction")


def feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importances of the default forest fitted on the training side."""
    split, _ = split_prepared(spark, data_dir)
    fitted = fit_classifier(split.where(F.col("side") == "train"), ModelSetting("random_forest"))
    return spark.createDataFrame(fitted.importances(), IMPORTANCE_SCHEMA)


def _settings(spark: SparkSession, data_dir: str) -> list[dict]:
    rows = inputs.model_settings(spark, data_dir).orderBy("setting_id").collect()
    return [r.asDict() for r in rows]


def evaluate_setting(
    split: DataFrame, setting: ModelSetting, setting_id: int, laid_out: DataFrame | None = None
) -> tuple[DataFrame, FittedClassifier]:
    """Fit on the training side, score the test side, and compute the held-out metrics row.

    `laid_out` is the training side as `kept_layout` gives it, if several settings share it.
    """
    train = split.where(F.col("side") == "train") if laid_out is None else laid_out
    fitted = fit_classifier(train, setting, laid_out=laid_out is not None)
    test = split.where(F.col("side") == "test")
    scored = fitted.score(test, keep=[LABEL]).select(
        F.lit(setting_id).cast("int").alias("setting_id"), KEY,
        F.col(LABEL).alias("label"), "score", "prediction",
    )
    table = metrics.metrics_table(scored, ["setting_id"])
    row = table.select(
        "setting_id", F.lit(setting.kind).alias("classifier"), F.col("n").alias("test_rows"),
        *EVAL_COLUMNS[3:],
    )
    return row, fitted


def train_and_evaluate_job(spark: SparkSession, data_dir: str, setting_id: int = 1) -> DataFrame:
    """Held-out metrics of one model setting; an invalid setting is an error naming the field."""
    found = [r for r in _settings(spark, data_dir) if r["setting_id"] == setting_id]
    if not found:
        raise InvalidSetting(f"setting_id: no setting {setting_id}")
    setting = ModelSetting.from_row(found[0])
    split, _ = split_prepared(spark, data_dir)
    row, _ = evaluate_setting(split, setting, setting_id)
    return materialize(row, "model_evaluation")


def _valid_settings(spark: SparkSession, data_dir: str, kinds=None) -> list[tuple[int, ModelSetting]]:
    out = []
    for r in _settings(spark, data_dir):
        try:
            s = ModelSetting.from_row(r)
        except InvalidSetting:
            continue
        if kinds is None or s.kind in kinds:
            out.append((r["setting_id"], s))
    return out


def compare_models_job(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Held-out metrics of every valid setting, all on one shared split."""
    split, _ = split_prepared(spark, data_dir)
    settings = _valid_settings(spark, data_dir)

    with kept_layout(split.where(F.col("side") == "train")) as train, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:

        def run(item):
            sid, s = item
            row, _ = evaluate_setting(split, s, sid, train)
            return row.collect()[0]

        rows = list(pool.map(run, settings))
    schema = StructType([
        StructField("setting_id", IntegerType()), StructField("classifier", StringType()),
        StructField("test_rows", LongType()),
        *[StructField(c, DoubleType()) for c in EVAL_COLUMNS[3:]],
    ])
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def importances_by_model_job(spark: SparkSession, data_dir: str, parallelism: int = 8) -> DataFrame:
    """Importances of every valid tree-based setting, fitted on the shared training side."""
    split, _ = split_prepared(spark, data_dir)
    settings = _valid_settings(spark, data_dir, kinds={"decision_tree", "random_forest", "gradient_boosting"})
    with kept_layout(split.where(F.col("side") == "train")) as train, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:

        def run(item):
            sid, s = item
            return [(sid, f, v) for f, v in fit_classifier(train, s, laid_out=True).importances()]

        rows = [r for part in pool.map(run, settings) for r in part]
    return spark.createDataFrame(rows, "setting_id int, feature string, importance double")


def default_forest(spark: SparkSession, data_dir: str) -> tuple[FittedClassifier, CleaningParams]:
    """The default forest fitted on all prepared rows, with its cleaning parameters."""
    prepared, params = inputs.prepared_table(spark, data_dir)
    return fit_classifier(prepared, ModelSetting("random_forest")), params


def score_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current record scored with the default forest, prepared with fitted fill values."""
    model, params = default_forest(spark, data_dir)
    rows = apply_preparation(inputs.current_table(spark, data_dir), params)
    return model.score(rows, missing="keep")


def score_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = default_forest(spark, data_dir)
    scored = model.score(prepared_profile_rows(spark, data_dir), key="profile_id")
    return scored.select("profile_id", F.col("score").alias("probability"), "prediction")


def best_changes(model: FittedClassifier, profiles: DataFrame, values: DataFrame) -> DataFrame:
    """For each profile, grid and swept column, the value that brings the predicted risk lowest.

    `profiles` and `values` are as for `expand_scenarios`. Of values with equal risk the one
    nearest to the profile's own counts, then the smaller. Columns that cannot be swept are
    left out. `best_risk` may be above `risk_now` if the sweep lacks the profile's own value.
    """
    sweep = ["grid_name", "column_name"]
    changes = expand_scenarios(profiles, values.where(F.col("column_name").isin(SWEEPABLE)), keep=[*sweep, "own_value", "new_value"])
    scored = model.score(changes, key="profile_id", keep=[*sweep, "own_value", "new_value"])
    distance = F.abs(F.col("new_value") - F.col("own_value"))
    best = scored.groupBy("profile_id", *sweep).agg(F.min(F.struct("score", distance.alias("distance"), "new_value")).alias("best"))
    now = model.score(profiles, key="profile_id").select("profile_id", F.col("score").alias("risk_now"))
    return best.join(now, "profile_id").select(
        "profile_id", *sweep, "risk_now", F.col("best.new_value").alias("best_value"), F.col("best.score").alias("best_risk")
    )


def best_change_per_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value in each what-if sweep would bring a user's predicted risk lowest."""
    model, _ = default_forest(spark, data_dir)
    values = scenario_values(inputs.scenario_grid(spark, data_dir))
    return best_changes(model, prepared_profile_rows(spark, data_dir, keep_raw=True), values)


def _age_curve(model: FittedClassifier, profiles: DataFrame) -> DataFrame:
    """Each profile scored at every whole age of CURVE_AGES, other features held."""
    spark = profiles.sparkSession
    lo, hi = CURVE_AGES
    ages = F.broadcast(spark.range(lo, hi + 1).select(F.col("id").cast("double").alias("_age")))
    swept = profiles.crossJoin(ages).withColumn("age", F.col("_age")).drop("_age")
    scored = model.score(swept, key="profile_id", keep=["age"])
    return scored.select("profile_id", "age", F.col("score").alias("probability"))


def risk_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(disease) of each accepted profile at ages 40..65 from the default forest."""
    model, _ = default_forest(spark, data_dir)
    return _age_curve(model, prepared_profile_rows(spark, data_dir))


def tuned_forest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, FittedClassifier]:
    """Every candidate of the forest grid with its mean held-out AUC, and the winner refitted.

    The candidates' table is written with the winner marked. Within a session, a search over
    unchanged check-ups is not repeated.
    """

    def search() -> tuple[DataFrame, FittedClassifier]:
        prepared, _ = inputs.prepared_table(spark, data_dir)
        result, best = cross_validated_search(prepared, forest_grid(GRID_SEED), seed=FOLD_SEED)
        setting = ModelSetting("random_forest", num_trees=best.num_trees, max_depth=best.max_depth,
                               criterion=best.impurity, max_features=best.feature_subset, seed=FOLD_SEED)
        return result, fit_classifier(prepared, setting)

    return inputs.written_once(spark, data_dir, "checkups", "forest_search", search)


def cross_validated_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of every forest candidate of the grid, the winner marked."""
    return tuned_forest(spark, data_dir)[0]


def tuned_risk_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(disease) of each accepted profile at ages 40..65 from the forest that won the search."""
    return _age_curve(tuned_forest(spark, data_dir)[1], prepared_profile_rows(spark, data_dir))


def apply_cleaning_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid intake lines prepared with fill values fitted on the check-ups, not trimmed."""
    _, params = inputs.prepared_table(spark, data_dir)
    parsed = intake.valid_rows(intake.classify_lines(inputs.intake_lines(spark, data_dir)))
    return apply_preparation(parsed, params, keep=["source_file", "line_no"])
