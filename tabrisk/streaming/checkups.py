"""Streams over check-up rows: the current table, running class counts, daily site volume.

The current version per record is kept by Spark's state store: a streaming aggregation
`max_by(row, (received_at, source_file, line_no))` per record in update mode emits a
record's row whenever its current version changes, and a late, older version never
wins. Each micro-batch's emissions are written as one batch folder; the current table
is the latest emission per record.

Class counts move a record between (age, label) groups when a newer version arrives:
each micro-batch looks up the changed records' previous groups among earlier
emissions and writes +1/-1 deltas; counts are the sums of deltas.

Daily site volume deduplicates lines and (site, day, record) triples in the state
store and counts them per (site, day); there is no watermark, so no row is dropped
for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.functions.units import age_in_years
from tabrisk.schema import CHECKUP_COLUMNS, KEY, LABEL, VERSION_ORDER
from tabrisk.streaming.batch_table import BatchTable, run_until_caught_up


def current_version_stream(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Streaming aggregation emitting the current row of every record it updates."""
    rest = [c for c in rows.columns if c != key]
    agg = rows.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(*VERSION_ORDER)).alias("_v"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c) for c in rest])


class CurrentCheckups:
    """The current check-up table and the class counts, maintained from a check-up stream."""

    def __init__(self, spark: SparkSession, root: str, with_counts: bool = True):
        self.spark = spark
        self.updates = BatchTable(spark, root, "current_updates")
        self.deltas = BatchTable(spark, root, "class_count_deltas") if with_counts else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*CHECKUP_COLUMNS)
        if self.deltas is not None:
            new = batch.select(KEY, age_in_years("age").alias("age_years"), F.col(LABEL))
            earlier = self.updates.read(before=batch_id)
            parts = [new.select("age_years", LABEL, F.lit(1).cast("long").alias("d"))]
            if earlier is not None:
                touched = earlier.join(new.select(KEY), KEY, "left_semi")
                prev = touched.groupBy(KEY).agg(
                    F.max_by(F.struct("age", LABEL), "batch_id").alias("_p")
                )
                parts.append(prev.select(
                    age_in_years(F.col("_p.age")).alias("age_years"), F.col(f"_p.{LABEL}").alias(LABEL),
                    F.lit(-1).cast("long").alias("d"),
                ))
            delta = parts[0]
            for p in parts[1:]:
                delta = delta.unionByName(p)
            self.deltas.write(delta.groupBy("age_years", LABEL).agg(F.sum("d").alias("d")), batch_id)
        self.updates.write(batch, batch_id)

    def run(self, source: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(current_version_stream(source.select(*CHECKUP_COLUMNS)), self.process,
                            checkpoint, output_mode="update")

    def current(self) -> DataFrame | None:
        latest = self.updates.latest([KEY])
        return None if latest is None else latest.select(*CHECKUP_COLUMNS)

    def class_counts(self) -> DataFrame | None:
        d = self.deltas.read() if self.deltas is not None else None
        if d is None:
            return None
        counts = d.groupBy("age_years", LABEL).agg(F.sum("d").alias("n"))
        return counts.where(F.col("n") > 0).select("age_years", LABEL, F.col("n").cast("long").alias("n"))


def exam_date(ts) -> "F.Column":
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


class DailySiteCounts:
    """Lines and distinct records per (site, examination day) from a check-up stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.rows = BatchTable(spark, root, "site_day_rows")
        self.records = BatchTable(spark, root, "site_day_records")

    def run(self, source: DataFrame, checkpoint: str) -> None:
        dated = source.where(F.col("examined_at").isNotNull()).select(
            "site_code", exam_date(F.col("examined_at")).alias("exam_date"),
            "record_id", "source_file", "line_no",
        )
        lines = dated.dropDuplicates(["source_file", "line_no"]).groupBy("site_code", "exam_date").agg(
            F.count(F.lit(1)).alias("rows")
        )
        records = dated.dropDuplicates(["site_code", "exam_date", "record_id"]).groupBy(
            "site_code", "exam_date"
        ).agg(F.count(F.lit(1)).alias("records"))
        run_until_caught_up(lines, self.rows.write, f"{checkpoint}/rows", output_mode="update")
        run_until_caught_up(records, self.records.write, f"{checkpoint}/records", output_mode="update")

    def counts(self) -> DataFrame | None:
        keys = ["site_code", "exam_date"]
        rows, records = self.rows.latest(keys), self.records.latest(keys)
        if rows is None or records is None:
            return None
        return rows.join(records, keys).select(*keys, "rows", "records")
