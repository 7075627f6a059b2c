"""Session helpers: reading named tables and locating the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from the session (`spark.checkpoint.dir`). Only a local-mode session without
    that setting gets a fresh folder of its own, so a single-machine run still works;
    a cluster session without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: written tables and checkpoints need a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabrisk-"))
    return sc.getCheckpointDir()


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for a table written by this run."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def write_and_reload(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write `df` as Parquet at `path` and return a DataFrame reading it back.

    Reading back cuts the lineage: later stages and retries start from the files,
    not from a recomputation of the whole plan.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh table under the shared folder and return the reloaded table."""
    return write_and_reload(df, new_table_path(df.sparkSession, name))
