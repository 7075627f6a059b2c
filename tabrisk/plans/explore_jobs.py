"""Jobs that profile the prepared table: shape, scaling, correlations, histograms, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators import explore
from tabrisk.plans import inputs
from tabrisk.schema import CATEGORY_COLUMNS, FEATURES, KEY, LABEL

# Fixed bmi edges (kg/m^2) so histograms of different runs line up.
BMI_EDGES = [15.0, 20.0, 25.0, 30.0, 35.0, 40.0, 45.0, 50.0]


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared, _ = inputs.prepared_table(spark, data_dir)
    return prepared


def table_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.table_shape(_prepared(spark, data_dir))


def minmax_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.minmax_scale(_prepared(spark, data_dir), FEATURES)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(_prepared(spark, data_dir), FEATURES)


def histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.histogram(_prepared(spark, data_dir), ["mean_ap", "age", "bmi"])


def histogram_with_edges_job(spark: SparkSession, data_dir: str, variable: str = "bmi",
                             edges=None) -> DataFrame:
    return explore.histogram_with_edges(_prepared(spark, data_dir), variable, edges or BMI_EDGES)


def unpivot_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.unpivot_columns(_prepared(spark, data_dir), KEY, CATEGORY_COLUMNS)


def category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_counts(_prepared(spark, data_dir), CATEGORY_COLUMNS)


def cohort_category_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.category_counts(
        _prepared(spark, data_dir), CATEGORY_COLUMNS, where=F.col(LABEL) == 1.0
    )


def joint_distribution_job(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    return explore.joint_distribution(_prepared(spark, data_dir), "bmi", "mean_ap", bins)


def feature_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per examination month: prepared rows, positive rate and mean of each feature, to see
    whether the population shifts between months."""
    current = inputs.current_table(spark, data_dir)
    return explore.monthly_feature_means(
        _prepared(spark, data_dir), current.select(KEY, "examined_at"), KEY, "examined_at"
    )
