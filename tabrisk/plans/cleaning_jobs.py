"""Jobs over check-ups: versions, unit conversions, quantiles, filling, trimming and preparation.

Every job takes (spark, data_dir) and returns a DataFrame. Jobs whose result is a
table others build on (current check-ups, prepared patients) write it under the
session's shared folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.units import (
    age_in_years,
    body_mass_index,
    height_in_metres,
    mean_arterial_pressure,
)
from tabrisk.operators import cleaning, quantiles, versions
from tabrisk.operators.explore import class_counts_by_age, group_counts
from tabrisk.plans import inputs
from tabrisk.schema import CHECKUP_COLUMNS, KEY, LABEL, RAW_COLUMNS, RAW_FEATURES, TRIMMED_RAW, VERSION_ORDER
from tabrisk.session import materialize

QUANTILE_PROBS = {"q_low": cleaning.LOW_Q, "q_high": cleaning.HIGH_Q}


def current_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per record: latest receipt, then file, then line; copies collapse."""
    return inputs.current_table(spark, data_dir)


def dedupe_checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-up rows with lines loaded twice removed; corrected versions all stay."""
    return versions.dedupe_rows(inputs.checkups(spark, data_dir))


def conflicting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived in differing versions, with the fields that changed."""
    return versions.conflicting_versions(inputs.checkups(spark, data_dir))


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's versions in the order of receipt, with the fields that each one changed."""
    return versions.version_history(inputs.checkups(spark, data_dir))


def height_to_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current_table(spark, data_dir)
    return cur.select(KEY, height_in_metres("height").alias("height_m"))


def age_to_years(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current_table(spark, data_dir)
    return cur.select(KEY, age_in_years("age").alias("age_years"))


def body_mass_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current_table(spark, data_dir)
    return cur.select(KEY, body_mass_index("weight", height_in_metres("height")).alias("bmi"))


def mean_arterial_pressure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = inputs.current_table(spark, data_dir)
    return cur.select(KEY, mean_arterial_pressure("ap_hi", "ap_lo").alias("mean_ap"))


# Pressure ranges used by the plausibility filter: systolic and diastolic mmHg.
PLAUSIBLE_PRESSURE = {"ap_hi": (90.0, 180.0), "ap_lo": (60.0, 120.0)}


def range_filter_job(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    """Current records whose pressures lie inside plausible inclusive ranges."""
    cur = inputs.current_table(spark, data_dir)
    return cleaning.range_filter(cur, ranges or PLAUSIBLE_PRESSURE)


def impute_median_job(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Current records with the 11 feature fields filled by exact lower medians."""
    cur = inputs.current_table(spark, data_dir).select(KEY, *RAW_COLUMNS)
    return cleaning.impute_median(cur, RAW_FEATURES, exact=exact)


def approx_impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As impute_median_job with sketch medians (rank error 0.001 n)."""
    return impute_median_job(spark, data_dir, exact=False)


def column_quantiles_job(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """2.5% and 97.5% quantiles of the 12 raw columns of the current records."""
    cur = inputs.current_table(spark, data_dir)
    if exact:
        q = quantiles.exact_quantiles(cur, RAW_COLUMNS, QUANTILE_PROBS)
    else:
        q = quantiles.approx_quantiles(cur, RAW_COLUMNS, QUANTILE_PROBS, relative_error=0.005)
    return q.select("column_name", "q_low", "q_high")


def approx_column_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_quantiles_job(spark, data_dir, exact=False)


def trim_outliers_job(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Current records with all five measurements inside their 2.5%-97.5% quantile bounds."""
    cur = inputs.current_table(spark, data_dir)
    return cleaning.trim_outliers(cur, TRIMMED_RAW, exact=exact).select(*CHECKUP_COLUMNS)


def approx_trim_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trim_outliers_job(spark, data_dir, exact=False)


def trim_until_stable_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat exact trimming, with bounds recomputed on each pass's survivors, until stable.

    Current versions are picked with the trimmed columns alone, so the others are never
    shuffled. Every pass is a box filter on the same five columns, so the survivors of k
    passes are the input filtered by the intersection of all k boxes. Each pass is therefore
    one histogram aggregate over a narrow written table, with a filter of literal
    bounds that the Parquet reader can use to skip row groups; lineage never grows.
    """
    rows = inputs.checkups(spark, data_dir).select(KEY, *TRIMMED_RAW, *VERSION_ORDER)
    narrow = materialize(versions.current_versions_of_table(rows).select(KEY, *TRIMMED_RAW), "trim_input")
    survivors, passes = cleaning.trim_until_stable(narrow, TRIMMED_RAW)
    return survivors.select(KEY, F.lit(passes).cast("int").alias("passes"))


def prepare_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready table: converted, median-filled, trimmed, with bmi and mean_ap."""
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return prepared


def approx_prepare_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """prepare_patients with sketch medians and trimming bounds."""
    prepared, _ = cleaning.prepare_patients(inputs.current_table(spark, data_dir), exact=False)
    return prepared


def reference_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preparation by the literal rule: all 12 columns, label included, filled and trimmed."""
    prepared, _ = cleaning.prepare_patients(
        inputs.current_table(spark, data_dir), trim_every_column=True
    )
    return prepared


def cleaning_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value and trimming bounds per prepared column, as fitted on the check-ups."""
    params = cleaning.fit_preparation(inputs.current_table(spark, data_dir))
    return params.to_frame(spark)


def cleaned_age_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """After preparation: people per whole-year age and label."""
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return group_counts(prepared, ["age", LABEL])


def class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records per whole-year age and label, before any cleaning."""
    return class_counts_by_age(inputs.current_table(spark, data_dir))

