"""Tables that one run writes step by step and that readers see all at once.

Each run writes its part of every table into folders of its own, and last of all one row into
the list of finished runs. That row is a single file, which a file system shows whole or not at
all. Readers take only the folders of finished runs, so a run that stops at any point, even in
the middle of a write, changes nothing, and the next run starts afresh. One run writes at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RunTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, run: str) -> str:
        return f"{self.root}/{name}/run=run-{run}"

    def write(self, run: str, name: str, df: DataFrame) -> DataFrame:
        """Write this run's part of table `name` and return it, read back."""
        df.write.parquet(self.path(name, run))
        return self.spark.read.schema(df.schema).parquet(self.path(name, run))

    def finished(self) -> DataFrame:
        """Finished runs: number (1, 2, ...) and run."""
        schema = "number long, run string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/finished")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def finish(self, run: str) -> None:
        """Make everything that the run has written visible."""
        number = (self.finished().agg(F.max("number")).first()[0] or 0) + 1
        self.spark.range(number, number + 1, numPartitions=1).select(F.col("id").alias("number")).write.parquet(
            self.path("finished", run)
        )

    def read(self, name: str) -> DataFrame | None:
        """All finished runs' rows of table `name`, or None before the first run has finished."""
        runs = self.finished().select("run")
        if runs.isEmpty():
            return None
        return self.spark.read.parquet(f"{self.root}/{name}").join(runs, "run", "left_semi").drop("run")

    def latest(self, name: str) -> DataFrame | None:
        """Table `name` as the last finished run wrote it, or None before the first."""
        last = self.finished().orderBy(F.desc("number")).first()
        return None if last is None else self.spark.read.parquet(f"{self.root}/{name}/run={last['run']}")
