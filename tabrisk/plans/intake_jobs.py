"""Jobs over delivered intake lines: parsing, per-file report, incremental load and merge."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.versions import current_versions_of_table
from tabrisk.plans import inputs
from tabrisk.session import materialize, new_table_path
from tabrisk.sources import intake
from tabrisk.sources.loader import IntakeTable
from tabrisk.sources.run_tables import RunTables


def _classified(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = inputs.intake_lines(spark, data_dir)
    headers = intake.file_headers(lines)
    return materialize(intake.classify_lines(lines, headers), "intake_classified"), headers


def load_patient_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid delivered line; invalid lines go to a quarantine table."""
    classified, _ = _classified(spark, data_dir)
    materialize(intake.quarantine(classified), "intake_quarantine")
    return materialize(intake.valid_rows(classified), "intake_rows")


def intake_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: lines, header check, and valid, skipped and invalid line counts."""
    classified, headers = _classified(spark, data_dir)
    return intake.file_report(classified, headers)


def incremental_intake_load_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows appended by loading every delivered file not yet in the check-up table.

    `root` is the lasting folder of the appended rows, the quarantine and the ledger: a second
    run over it appends nothing. Without it, each call loads into a fresh folder.
    """
    table = IntakeTable(spark, root or new_table_path(spark, "checkup_appends"))
    return table.append_new_files(inputs.intake_lines(spark, data_dir), inputs.checkups(spark, data_dir))


def upsert_intake_into_checkups_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current check-up table after merging all parsed intake rows by record id.

    `root` is the lasting folder of the merged table and the quarantine. Each run replaces the
    table there by its merge with the check-ups and the delivered lines, and a stopped run leaves
    it as it was. Without `root`, each call starts from the check-ups alone.
    """
    runs = RunTables(spark, root or new_table_path(spark, "checkup_merges"))
    classified, _ = _classified(spark, data_dir)
    rows = inputs.checkups(spark, data_dir).unionByName(intake.as_checkup_rows(intake.valid_rows(classified)))
    before = runs.latest("current")
    if before is not None:
        rows = rows.unionByName(before)
    run = uuid.uuid4().hex
    merged = runs.write(run, "current", current_versions_of_table(rows))
    runs.write(run, "quarantine", intake.quarantine(classified))
    runs.finish(run)
    return merged
