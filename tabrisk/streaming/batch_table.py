"""Tables written one folder per micro-batch, replay-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text


class BatchTable:
    """Folder `root/name` with one Parquet folder `batch_id=N` per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or replace, on a replay) the folder of `batch_id`."""
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self, before: int | None = None, upto: int | None = None) -> DataFrame | None:
        """All batches (with a `batch_id` column), optionally only ids < before or <= upto."""
        try:
            df = self.spark.read.parquet(self.path)
        except Exception as err:
            if _missing_path(err):
                return None
            raise
        if before is not None:
            df = df.where(F.col("batch_id") < before)
        if upto is not None:
            df = df.where(F.col("batch_id") <= upto)
        return df

    def read_batch(self, batch_id: int) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.path}/batch_id={int(batch_id)}")
        except Exception as err:
            if _missing_path(err):
                return None
            raise

    def latest(self, keys: list[str], before: int | None = None) -> DataFrame | None:
        """Per key, the row of the latest batch (merge-on-read of upserted rows)."""
        df = self.read(before=before)
        if df is None:
            return None
        rest = [c for c in df.columns if c not in keys and c != "batch_id"]
        picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_v"))
        return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest])


def table_stream(spark: SparkSession, folder: str, schema: StructType, glob: str = "*.parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in `folder` (matching `glob`) as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through `handler(batch_df, batch_id)`, then stop.

    Progress is checkpointed at `checkpoint`; starting again resumes after the last
    completed micro-batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
