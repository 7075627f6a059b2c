"""Column quantiles, exact and approximate, for many columns in one pass.

Exact mode builds a value histogram per column: the columns are unpivoted into
(column_name, value) rows and counted with a hash aggregate that combines map-side,
so the shuffle carries one row per distinct value per map task however many input
rows there are. The q-quantile is then the smallest value whose cumulative count
reaches ceil(q * n), found with a running sum over that small histogram (one window
partition per column, sized by the column's distinct values, not by its rows).

The same histogram also gives quantiles of a median-filled column without touching
the rows again: filling adds the missing count to the fill value's bin.

Approximate mode uses `percentile_approx`, a mergeable sketch whose memory does not
grow with distinct values; use it for continuous columns with unbounded domains.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.functions.units import nan_to_null


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, n) for every distinct value of each column.

    Values are cast to double; NULL and NaN both count as missing and form the
    row with a NULL value.
    """
    as_double = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    stacked = as_double.unpivot([], list(columns), "column_name", "value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _rank_target(q: float, total):
    """ceil(q * total) in exact decimal arithmetic, so 0.025 * 40000 is exactly 1000."""
    return F.ceil(F.lit(Decimal(repr(float(q)))) * total.cast("decimal(20,0)"))


def quantiles_from_counts(counts: DataFrame, probs: Mapping[str, float],
                          with_missing: bool = True) -> DataFrame:
    """Exact lower quantiles from a value histogram.

    For each column and each (name, q) in `probs`: the smallest value v such that at
    least a fraction q of the column's non-missing values are <= v. NULL for a column
    with no value. Returns (column_name, n, missing, <name>...); without `with_missing`,
    only columns with a value appear and `missing` is left out.
    """
    present = counts.where(F.col("value").isNotNull())
    per_column = Window.partitionBy("column_name")
    running = per_column.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = present.select(
        "column_name",
        "value",
        F.sum("n").over(running).alias("cum"),
        F.sum("n").over(per_column).alias("total"),
    )
    picks = [
        F.min(F.when(F.col("cum") >= _rank_target(q, F.col("total")), F.col("value"))).alias(name)
        for name, q in probs.items()
    ]
    found = ranked.groupBy("column_name").agg(F.max("total").alias("n"), *picks)
    if not with_missing:
        return found.select("column_name", F.col("n").cast("long").alias("n"), *[F.col(name) for name in probs])
    missing = (
        counts.groupBy("column_name")
        .agg(F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))
    )
    return missing.join(found, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.col("missing").cast("long").alias("missing"),
        *[F.col(name) for name in probs],
    )


def filled_counts(counts: DataFrame, fills: DataFrame) -> DataFrame:
    """The histogram after replacing every missing value by its column's fill value.

    `fills` has (column_name, fill). Columns without a fill keep their missing bin.
    """
    joined = counts.join(F.broadcast(fills.select("column_name", "fill")), "column_name", "left")
    moved = joined.select(
        "column_name",
        F.when(F.col("value").isNull(), F.col("fill")).otherwise(F.col("value")).alias("value"),
        "n",
    )
    return moved.groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Exact lower quantiles of several columns in one scan; see `quantiles_from_counts`."""
    return quantiles_from_counts(value_counts(df, columns), probs)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles of several columns in one aggregate.

    Each returned value is a value of the column whose rank is within
    `relative_error * n` of the exact rank. NULL and NaN are ignored; a column with
    no value gives NULLs. Returns (column_name, <name>...).
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    names = list(probs)
    qs = [float(probs[n]) for n in names]
    aggs = [
        F.percentile_approx(nan_to_null(F.col(c).cast("double")), qs, accuracy).alias(c)
        for c in columns
    ]
    one_row = df.agg(*aggs)
    stacked = one_row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_q"))
                    for c in columns
                ]
            )
        )
    )
    return stacked.select(
        "column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
