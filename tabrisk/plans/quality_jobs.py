"""Jobs that trace delivery quality per sending clinic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.quality import excess_cases, late_arrivals, site_quality
from tabrisk.plans import inputs
from tabrisk.schema import KEY


def site_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: lines, records, and shares of lines with missing or implausible values."""
    return site_quality(inputs.checkups(spark, data_dir))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic and examination month: receipt delays and late lines."""
    return late_arrivals(inputs.checkups(spark, data_dir))


def site_excess_disease_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clinic: disease cases against the number expected from its patients' age and gender,
    so that clinics with older patients compare fairly."""
    prepared, _ = inputs.prepared_table(spark, data_dir)
    sites = inputs.current_table(spark, data_dir).select(KEY, "site_code")
    return excess_cases(prepared.join(sites, KEY))
