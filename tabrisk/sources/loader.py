"""Loading delivered files into the check-up table exactly once.

A load run appends the typed rows of files not loaded before, their invalid lines (the
quarantine) and one ledger entry for each file. The three become visible together when the run
finishes, so a stopped run can be started again without duplicates or gaps.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.session import materialize
from tabrisk.sources import intake
from tabrisk.sources.run_tables import RunTables


class IntakeTable:
    """A folder holding appended check-up rows, quarantined lines and the file ledger."""

    def __init__(self, spark: SparkSession, root: str):
        self.runs = RunTables(spark, root)

    def rows(self) -> DataFrame | None:
        return self.runs.read("rows")

    def quarantined(self) -> DataFrame | None:
        return self.runs.read("quarantine")

    def ledger(self) -> DataFrame | None:
        return self.runs.read("ledger")

    def append_new_files(self, lines: DataFrame, base: DataFrame | None = None) -> DataFrame:
        """Parse and append the files of `lines` not loaded yet; return this run's rows.

        A file counts as loaded if the ledger or the `source_file` column of `base` names it.
        """
        for known in (base, self.ledger()):
            if known is not None:
                loaded = known.select(F.col("source_file").alias("loaded_file")).distinct()
                lines = lines.join(loaded, F.col("source_file").eqNullSafe(F.col("loaded_file")), "left_anti")
        classified = materialize(intake.classify_lines(lines), "intake_classified")
        run = uuid.uuid4().hex
        rows = self.runs.write(run, "rows", intake.as_checkup_rows(intake.valid_rows(classified)))
        self.runs.write(run, "quarantine", intake.quarantine(classified))
        files = classified.groupBy("source_file").agg(
            F.count_if(F.col("status") == "valid").alias("valid_lines"),
            F.count(F.lit(1)).alias("lines"),
            F.current_timestamp().alias("loaded_at"),
        )
        self.runs.write(run, "ledger", files)
        self.runs.finish(run)
        return rows
