"""Reading semicolon-separated patient export files with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabrisk.schema import RAW_COLUMNS, RAW_TYPES

# Layout of a patient export file: the record id, then the 12 raw columns.
EXPORT_SCHEMA = StructType(
    [StructField("id", LongType())] + [StructField(c, RAW_TYPES[c]) for c in RAW_COLUMNS]
)


def read_patient_csv(spark: SparkSession, path: str, schema: StructType = EXPORT_SCHEMA,
                     sep: str = ";") -> DataFrame:
    """Export files under `path` as typed rows, `id` renamed to record_id.

    The schema is declared, never inferred, so reading costs one pass and types do not
    depend on the data. A header that names other fields, or the same in another order, is an
    error. Malformed lines fail the read (FAILFAST); files that need line-level
    quarantine go through `tabrisk.sources.intake` instead.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("nanValue", "NaN")
        .schema(schema)
        .csv(path)
    )
    return df.withColumnRenamed("id", "record_id").select(
        "record_id", *[F.col(c) for c in RAW_COLUMNS]
    )


def write_patient_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write record_id and the 12 raw columns as export files with a header."""
    out = df.select(F.col("record_id").alias("id"), *RAW_COLUMNS)
    out.write.option("header", True).option("sep", sep).csv(path)
