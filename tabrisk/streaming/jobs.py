"""Stream jobs over a data folder: each reads its table as a file stream, processes all
that has arrived, and returns the resulting table. Outputs and checkpoints live in a
fresh folder under the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.plans.model_jobs import default_forest
from tabrisk.schema import CHECKUP_SCHEMA, INTAKE_SCHEMA, SCORE_LOG_SCHEMA
from tabrisk.session import new_table_path
from tabrisk.streaming.batch_table import table_stream
from tabrisk.streaming.checkups import CurrentCheckups, DailySiteCounts
from tabrisk.streaming.ingest import IntakeStream
from tabrisk.streaming.scoring import IntakeScoring, RunMetrics


def _stream(spark: SparkSession, data_dir: str, name: str, schema):
    """The table's files as a stream, be it one file or a folder of them.

    Given as a pattern, the path may be either; a plain path would have to be a folder.
    """
    return table_stream(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", schema)


def stream_ingest_checkups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_table_path(spark, "stream_ingest")
    job = IntakeStream(spark, root)
    job.run(_stream(spark, data_dir, "intake_lines", INTAKE_SCHEMA), f"{root}/_checkpoint")
    return job.valid_rows()


def stream_current_checkups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_table_path(spark, "stream_current")
    job = CurrentCheckups(spark, root, with_counts=False)
    job.run(_stream(spark, data_dir, "checkups", CHECKUP_SCHEMA), f"{root}/_checkpoint")
    return job.current()


def stream_class_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_table_path(spark, "stream_class_counts")
    job = CurrentCheckups(spark, root, with_counts=True)
    job.run(_stream(spark, data_dir, "checkups", CHECKUP_SCHEMA), f"{root}/_checkpoint")
    return job.class_counts()


def stream_daily_site_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_table_path(spark, "stream_site_counts")
    job = DailySiteCounts(spark, root)
    job.run(_stream(spark, data_dir, "checkups", CHECKUP_SCHEMA), f"{root}/_checkpoint")
    return job.counts()


def stream_metrics_by_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_table_path(spark, "stream_metrics")
    job = RunMetrics(spark, root)
    job.run(_stream(spark, data_dir, "score_log", SCORE_LOG_SCHEMA), f"{root}/_checkpoint")
    return job.table()


def stream_score_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model, params = default_forest(spark, data_dir)
    root = new_table_path(spark, "stream_scores")
    job = IntakeScoring(spark, root, model, params)
    job.run(_stream(spark, data_dir, "intake_lines", INTAKE_SCHEMA), f"{root}/_checkpoint")
    return job.table()
