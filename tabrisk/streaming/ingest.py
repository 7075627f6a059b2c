"""Continuous parsing of delivered intake lines, with lines waiting for their file's header.

State kept between micro-batches: the headers seen so far (one row per file) and the
lines still waiting for a header. Each micro-batch classifies every line whose header
is known with the batch loader's rules, writes valid rows and quarantined lines, and
carries the rest forward. The final output is the batch loader's result, whatever the
arrival order, batch boundaries or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabrisk.schema import INTAKE_SCHEMA
from tabrisk.sources import intake
from tabrisk.streaming.batch_table import BatchTable, run_until_caught_up


class IntakeStream:
    """Stream state and outputs under `root`: headers, pending, rows, quarantine."""

    def __init__(self, spark: SparkSession, root: str,
                 on_rows: Callable[[DataFrame, int], None] | None = None):
        self.spark = spark
        self.root = root
        self.headers = BatchTable(spark, root, "headers")
        self.pending = BatchTable(spark, root, "pending")
        self.rows = BatchTable(spark, root, "rows")
        self.quarantined = BatchTable(spark, root, "quarantine")
        self.on_rows = on_rows

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cols = INTAKE_SCHEMA.fieldNames()
        lines = batch.select(*cols)
        waiting = self.pending.read_batch(batch_id - 1) if batch_id > 0 else None
        if waiting is not None:
            lines = lines.unionByName(waiting.select(*cols))
        self.headers.write(intake.file_headers(batch.select(*cols)), batch_id)
        known_headers = self.headers.read(upto=batch_id).drop("batch_id")
        ready = lines.join(known_headers.select("source_file"), "source_file", "left_semi")
        still_waiting = lines.join(known_headers.select("source_file"), "source_file", "left_anti")
        classified = intake.classify_lines(ready, known_headers).persist()
        try:
            valid = intake.valid_rows(classified)
            self.rows.write(valid, batch_id)
            self.quarantined.write(intake.quarantine(classified), batch_id)
            if self.on_rows is not None:
                self.on_rows(self.rows.read_batch(batch_id), batch_id)
        finally:
            classified.unpersist()
        self.pending.write(still_waiting, batch_id)

    def run(self, source: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(source, self.process, checkpoint)

    def valid_rows(self) -> DataFrame:
        df = self.rows.read()
        return df.drop("batch_id").select(*intake.PARSED_COLUMNS) if df is not None else None
