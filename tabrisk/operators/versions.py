"""Record versions: rows loaded twice, corrected versions, the current row and the history of each record.

The first three operators are hash/sort aggregations with a map-side partial step, so a
record (or a file) holding a large share of all rows is reduced inside each map task
before anything is shuffled. The history of versions needs them in order; there, a record
with many versions is cut into ranges, so no operator sorts whole groups in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.schema import KEY, RAW_COLUMNS, VERSION_ORDER
from tabrisk.session import materialize

# Records are counted in groups by hash. A group with more rows than this holds one with many versions.
MOST_GROUP_ROWS = 1_000_000
RECORD_GROUPS = 65_536
# Rows that a task can sort in memory when it combines versions.
ROWS_PER_TASK = 500_000


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop rows loaded twice: one row per distinct row, NULL equal to NULL and NaN to NaN.

    Corrected versions differ in some column and all stay. Planned as a hash aggregate
    on all columns with a partial step before the shuffle.
    """
    return df.distinct()


def current_versions(
    df: DataFrame, key: str = KEY, order: Sequence[str] = tuple(VERSION_ORDER)
) -> DataFrame:
    """One row per `key`: the row with the greatest `order` tuple, its values unchanged.

    Newer versions replace whole rows (NULLs included); nothing is merged from older
    versions. Identical copies tie on the ordering and are interchangeable. The result is
    independent of input order and partitioning, and idempotent.
    """
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_current")
    )
    return picked.select(key, *[F.col(f"_current.{c}").alias(c) for c in rest])


def current_versions_of_table(
    df: DataFrame, key: str = KEY, order: Sequence[str] = tuple(VERSION_ORDER), most: int = MOST_GROUP_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """The rows of `current_versions`, for a large table in which most records have few versions.

    Combining versions before the shuffle sorts all rows there, only to send nearly as many. So
    rows are dealt out by record first and combined after that. Only groups of records with more
    than `most` rows are combined first, so that no task gets all versions of such a record.
    A table with more than `rows_per_task` rows for each of the session's shuffle partitions is
    dealt out into more of them, so that tasks need not spill what they sort.
    """
    group = F.pmod(F.xxhash64(key), F.lit(RECORD_GROUPS))
    sizes = df.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.sum("n").alias("rows"), F.collect_list(F.when(F.col("n") > most, F.col("group"))).alias("large")).first()
    tasks, large = math.ceil((found["rows"] or 0) / rows_per_task), found["large"]
    more = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    if not large:
        return current_versions(df.repartition(*more, key), key, order)
    few = current_versions(df.where(~group.isin(large)).repartition(*more, key), key, order)
    return few.unionByName(current_versions(df.where(group.isin(large)), key, order))


def _differs(c: str):
    """Aggregate: the column is not equal across the group's rows (NULL equals only NULL)."""
    values_differ = F.coalesce(F.min(c) != F.max(c), F.lit(False))
    null_mixed = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return values_differ | null_mixed


def conflicting_versions(
    df: DataFrame, key: str = KEY, fields: Sequence[str] = tuple(RAW_COLUMNS)
) -> DataFrame:
    """Records that arrived in two or more versions differing in `fields`, and which fields changed.

    Input rows are deduplicated first. `versions` counts the record's distinct rows;
    `changed` lists, in `fields` order, the fields not equal across all versions. Records
    whose rows differ only in file, line or times are not listed. All aggregate buffers
    are fixed-width, so this is a hash aggregate with a partial step.
    """
    distinct_rows = dedupe_rows(df)
    flags = [_differs(c).alias(f"_d_{c}") for c in fields]
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        *flags,
    )
    changed = F.array_compact(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in fields])
    )
    return (
        per_key.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select(key, "versions", "first_received", "last_received", "changed")
    )


def version_history(
    df: DataFrame,
    key: str = KEY,
    order: Sequence[str] = tuple(VERSION_ORDER),
    fields: Sequence[str] = tuple(RAW_COLUMNS),
) -> DataFrame:
    """Every distinct row with its `version` number within its record, and what it changed.

    `changed` lists, in `fields` order, the fields that differ from the version before (NULL
    equals NULL, NaN equals NaN); it is NULL for version 1. Rows are laid out in ranges of key
    and order. Within a range, numbers and comparisons come from a window; a record that goes on
    from an earlier range also takes the count and the last values from there. At most one
    record goes on at each range's start, so that table is no longer than the number of ranges,
    and only the first and last record of a range can be in it. Copies of a row share a range, so
    they are dropped there.
    """
    ranged = df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(dedupe_rows(ranged), "version_ranges")
    ends = ranged.groupBy("_range").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    # NULL is no minimum, but may be the key of a record.
    ends = ends.select(F.explode(F.array("first", "last", F.lit(None))).alias("_end")).distinct()
    values = F.struct(*fields)
    inside = Window.partitionBy(key, "_range").orderBy(*order)
    earlier = Window.partitionBy(key).orderBy("_range")
    carried = (
        ranged.join(F.broadcast(ends), F.col(key).eqNullSafe(F.col("_end")), "left_semi")
        .groupBy(key, "_range")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(values, F.struct(*order)).alias("last"))
        .select(
            F.col(key).alias("_key"), F.col("_range").alias("_to"), F.lag("last").over(earlier).alias("_carried"),
            F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
        )
        .where(F.col("_offset").isNotNull())
    )
    numbered = ranged.withColumn("_n", F.row_number().over(inside)).withColumn("_lag", F.lag(values).over(inside))
    joined = numbered.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_to")), "left")
    before = F.when(F.col("_n") == 1, F.col("_carried")).otherwise(F.col("_lag"))
    staged = joined.withColumn("version", F.col("_n") + F.coalesce("_offset", F.lit(0))).withColumn("_before", before)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in fields])
    )
    rest = [c for c in df.columns if c != key]
    return staged.select(key, "version", F.when(F.col("version") > 1, changed).alias("changed"), *rest)
