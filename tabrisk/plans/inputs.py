"""Loading the project's tables with declared schemas, and the shared derived inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.cleaning import CleaningParams, prepare_patients
from tabrisk.operators.versions import current_versions_of_table
from tabrisk.schema import (
    CHECKUP_SCHEMA,
    INTAKE_SCHEMA,
    PROFILE_SCHEMA,
    SCENARIO_SCHEMA,
    SCORE_LOG_SCHEMA,
)
from tabrisk.session import new_table_path, read_table, write_and_reload


def checkups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkups", CHECKUP_SCHEMA)


def intake_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "intake_lines", INTAKE_SCHEMA)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles", PROFILE_SCHEMA)


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log", SCORE_LOG_SCHEMA)


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenario_grid", SCENARIO_SCHEMA)


def model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_settings")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


# Tables this session already wrote, by (application, table, input fingerprint).
_WRITTEN: dict[tuple, tuple[str, object]] = {}


def _fingerprint(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Path, size and modification time of a table's files (metadata only, any filesystem)."""
    files = (
        spark.read.format("binaryFile")
        .load(f"{data_dir.rstrip('/')}/{name}.parquet")
        .select("path", "length", "modificationTime")
        .collect()
    )
    return tuple(sorted((r.path, r.length, str(r.modificationTime)) for r in files))


def _reuse(spark: SparkSession, key: tuple, build):
    """Write `build()` once per session and input fingerprint; later calls read the table."""
    full = (spark.sparkContext.applicationId,) + key
    hit = _WRITTEN.get(full)
    if hit is not None:
        path, extra = hit
        try:
            return spark.read.parquet(path), extra
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            del _WRITTEN[full]
    df, extra = build()
    path = new_table_path(spark, key[0])
    written = write_and_reload(df, path)
    _WRITTEN[full] = (path, extra)
    return written, extra


def written_once(spark: SparkSession, data_dir: str, source: str, name: str, build) -> tuple[DataFrame, object]:
    """The table and the object that `build` returns, kept while the files of `source` stay the same."""
    return _reuse(spark, (name, data_dir, _fingerprint(spark, data_dir, source)), build)


def current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current check-up table (one row per record), written once and read back.

    Within a session, a table already written from unchanged input files is reused.
    """
    key = ("current_checkups", data_dir, _fingerprint(spark, data_dir, "checkups"))
    table, _ = _reuse(spark, key, lambda: (current_versions_of_table(checkups(spark, data_dir)), None))
    return table


def prepared_table(
    spark: SparkSession, data_dir: str, exact: bool = True, trim_every_column: bool = False
) -> tuple[DataFrame, CleaningParams]:
    """The model-ready table, written once and read back, with its cleaning parameters."""
    key = ("prepared_patients", data_dir, exact, trim_every_column,
           _fingerprint(spark, data_dir, "checkups"))
    return _reuse(spark, key, lambda: prepare_patients(
        current_table(spark, data_dir), exact=exact, trim_every_column=trim_every_column
    ))
