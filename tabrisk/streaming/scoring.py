"""Streams over model scores: per-run metrics from the scoring log, risk of arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators import metrics
from tabrisk.operators.cleaning import CleaningParams, apply_preparation
from tabrisk.operators.models import FittedClassifier
from tabrisk.streaming.batch_table import BatchTable, run_until_caught_up
from tabrisk.streaming.ingest import IntakeStream

GROUP_KEYS = ["run_id", "score", "label", "prediction"]


class RunMetrics:
    """Per-run metrics kept up to date while scored rows stream into the log.

    Copies are removed by the state store (rows equal in run and record are copies),
    and usable rows are counted per (run, score, label, prediction) in update mode.
    Each micro-batch writes the updated counts, then recomputes the metrics of the
    runs it touched from the latest counts and writes them; the metrics table is the
    latest row per run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.groups = BatchTable(spark, root, "score_counts")
        self.metrics = BatchTable(spark, root, "run_metrics")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.groups.write(batch, batch_id)
        runs = batch.select("run_id").distinct()
        counts = self.groups.latest(GROUP_KEYS).join(runs, "run_id", "left_semi")
        self.metrics.write(metrics.metrics_table(counts, ["run_id"], weight="w"), batch_id)

    def run(self, source: DataFrame, checkpoint: str) -> None:
        usable = source.where(F.col("label").isNotNull() & F.col("probability").isNotNull()).select(
            "run_id", "record_id", "label", F.get("probability", 1).alias("score"), "prediction"
        )
        counted = usable.dropDuplicates(["run_id", "record_id"]).groupBy(*GROUP_KEYS).agg(
            F.count(F.lit(1)).alias("w")
        )
        run_until_caught_up(counted, self.process, checkpoint, output_mode="update")

    def table(self) -> DataFrame | None:
        return self.metrics.latest(["run_id"])


class IntakeScoring:
    """Risk of every valid arriving intake line, from a model and cleaning values fitted before."""

    def __init__(self, spark: SparkSession, root: str, model: FittedClassifier, params: CleaningParams):
        self.model = model
        self.params = params
        self.scores = BatchTable(spark, root, "intake_scores")
        self.ingest = IntakeStream(spark, root, on_rows=self.score_rows)

    def score_rows(self, rows: DataFrame, batch_id: int) -> None:
        prepared = apply_preparation(rows, self.params, keep=["source_file", "line_no"])
        scored = self.model.score(prepared, keep=["source_file", "line_no"], missing="keep")
        self.scores.write(
            scored.select("source_file", "line_no", "record_id",
                          F.col("score").alias("probability"), "prediction"),
            batch_id,
        )

    def run(self, source: DataFrame, checkpoint: str) -> None:
        self.ingest.run(source, checkpoint)

    def table(self) -> DataFrame | None:
        df = self.scores.read()
        return None if df is None else df.drop("batch_id")
