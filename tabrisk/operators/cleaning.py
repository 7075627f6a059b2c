"""Cleaning: unit conversion, median filling, outlier trimming and derived measures.

Anything learnt from data (fill values, trimming bounds) is fitted once into a small
`CleaningParams` object and then applied as literal expressions, so training rows,
later intake rows and user profiles are prepared by one code path. Applying the
parameters is a narrow projection plus filter: no shuffle, and the filter is a plain
conjunction of range predicates that Catalyst can push towards the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType, StringType

from tabrisk.functions.units import (
    age_in_years,
    body_mass_index,
    height_in_metres,
    mean_arterial_pressure,
    missing,
)
from tabrisk.operators.quantiles import (
    approx_quantiles,
    filled_counts,
    quantiles_from_counts,
    value_counts,
)
from tabrisk.schema import (
    FILLED_PREPARED,
    KEY,
    LABEL,
    PREPARED_COLUMNS,
    RAW_COLUMNS,
    TRIMMED_PREPARED,
)
from tabrisk.session import materialize

LOW_Q = 0.025
HIGH_Q = 0.975
MEDIAN_Q = 0.5

PARAMS_SCHEMA = StructType([
    StructField("column_name", StringType()),
    StructField("fill", DoubleType()),
    StructField("q_low", DoubleType()),
    StructField("q_high", DoubleType()),
])


@dataclass
class CleaningParams:
    """Fitted cleaning state: a fill value per filled column and bounds per trimmed column."""

    fills: dict[str, float] = field(default_factory=dict)
    bounds: dict[str, tuple[float, float]] = field(default_factory=dict)
    # Non-missing values seen per column when fitting (exact mode only).
    counts: dict[str, int] = field(default_factory=dict)

    def columns(self) -> list[str]:
        ordered = list(self.fills)
        return ordered + [c for c in self.bounds if c not in self.fills]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        for c in self.columns():
            lo, hi = self.bounds.get(c, (None, None))
            fill = self.fills.get(c)
            rows.append((c, None if fill is None else float(fill),
                         None if lo is None else float(lo), None if hi is None else float(hi)))
        return spark.createDataFrame(rows, PARAMS_SCHEMA)


def _require_values(name: str, value) -> float:
    if value is None:
        raise ValueError(f"column '{name}' has no non-missing value to take a median from")
    return float(value)


def fit_cleaning(
    df: DataFrame,
    fill_columns: Sequence[str],
    trim_columns: Sequence[str],
    exact: bool = True,
    low_q: float = LOW_Q,
    high_q: float = HIGH_Q,
    median_error: float = 0.0005,
    bound_error: float = 0.005,
) -> CleaningParams:
    """Fit fill values (lower medians) and trimming bounds on `df`.

    Bounds are the `low_q` and `high_q` quantiles of each trimmed column after filling,
    all taken from the same untrimmed table. Exact mode reads the rows once (one value
    histogram serves medians and filled bounds); approximate mode runs one sketch
    aggregate for the medians and one for the bounds, with the stated rank errors.
    Only the per-column results (a few numbers) reach the Spark driver.
    """
    fill_columns = list(fill_columns)
    trim_columns = list(trim_columns)
    params = CleaningParams()
    if exact:
        counts = value_counts(df, list(dict.fromkeys(fill_columns + trim_columns)))
        fills = quantiles_from_counts(
            counts.where(F.col("column_name").isin(fill_columns)), {"fill": MEDIAN_Q}
        ).select("column_name", "fill")
        moved = filled_counts(counts, fills) if fill_columns else counts
        bounds = quantiles_from_counts(
            moved.where(F.col("column_name").isin(trim_columns)),
            {"q_low": low_q, "q_high": high_q},
            with_missing=False,
        )
        bounds = bounds.select("column_name", "n", "q_low", "q_high")
        if fill_columns and trim_columns:
            # One query: the histogram exchange is shared by the fills and the bounds.
            rows = fills.join(bounds, "column_name", "full").collect()
        elif fill_columns:
            rows = fills.collect()
        else:
            rows = bounds.collect()
        got = {r["column_name"]: r for r in rows}
        for c in fill_columns:
            params.fills[c] = _require_values(c, got[c]["fill"] if c in got else None)
        for c in trim_columns:
            r = got.get(c)
            params.bounds[c] = (r["q_low"], r["q_high"]) if r is not None else (None, None)
            params.counts[c] = int(r["n"] or 0) if r is not None else 0
        return params

    if fill_columns:
        med = approx_quantiles(df, fill_columns, {"fill": MEDIAN_Q}, median_error).collect()
        got = {r["column_name"]: r["fill"] for r in med}
        for c in fill_columns:
            params.fills[c] = _require_values(c, got.get(c))
    filled = apply_fill(df, params.fills)
    if trim_columns:
        qs = approx_quantiles(filled, trim_columns, {"q_low": low_q, "q_high": high_q}, bound_error)
        got = {r["column_name"]: (r["q_low"], r["q_high"]) for r in qs.collect()}
        for c in trim_columns:
            params.bounds[c] = got.get(c, (None, None))
    return params


def apply_fill(df: DataFrame, fills: Mapping[str, float]) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by the column's fill value, keeping types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        if c in fills:
            dtype = types[c]
            filled = F.when(missing(c, dtype), F.lit(fills[c]).cast(dtype)).otherwise(F.col(c))
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def within_ranges(df: DataFrame, ranges: Mapping[str, tuple[float, float]]):
    """Predicate: every listed column lies in its inclusive range; NULL or NaN fails it."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c, (lo, hi) in ranges.items():
        if lo is None or hi is None:
            cond = cond & F.lit(False)
            continue
        term = F.col(c).isNotNull() & (F.col(c) >= F.lit(lo)) & (F.col(c) <= F.lit(hi))
        if isinstance(types[c], (DoubleType, FloatType)):
            term = term & ~F.isnan(F.col(c))
        cond = cond & term
    return cond


def range_filter(df: DataFrame, ranges: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Keep rows whose listed columns all lie inside inclusive [low, high] ranges.

    A value on a bound is kept; NULL or NaN in a listed column drops the row; the
    order of the ranges does not matter and applying the filter twice changes nothing.
    """
    return df.where(within_ranges(df, ranges))


def impute_median(
    df: DataFrame, columns: Sequence[str], exact: bool = True, relative_error: float = 0.0005
) -> DataFrame:
    """Fill NULL/NaN of `columns` with each column's lower median; other columns untouched.

    A column with no non-missing value raises an error naming it.
    """
    params = fit_cleaning(df, columns, [], exact=exact, median_error=relative_error)
    return apply_fill(df, params.fills)


def trim_outliers(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    low_q: float = LOW_Q,
    high_q: float = HIGH_Q,
    relative_error: float = 0.005,
) -> DataFrame:
    """Drop rows with any listed column outside its [low_q, high_q] quantile range.

    All bounds come from the untrimmed input, so column order is irrelevant.
    NULL or NaN in a listed column drops the row.
    """
    params = fit_cleaning(df, [], columns, exact=exact, low_q=low_q, high_q=high_q,
                          bound_error=relative_error)
    return range_filter(df, params.bounds)


def trim_until_stable(
    df: DataFrame,
    columns: Sequence[str],
    low_q: float = LOW_Q,
    high_q: float = HIGH_Q,
    rewrite_every: int = 8,
) -> tuple[DataFrame, int]:
    """Trim on exact quantile bounds, recomputed on the survivors, until a pass removes nothing.

    Returns the surviving rows and the number of passes run, including the last one
    that removed no row. Survivors of k passes are `df` filtered by the intersection of
    the k bound boxes, so each pass is a single aggregate over `df` through one literal
    range filter. A pass's row count comes from the next fit's histogram (after the
    first pass every surviving row has all listed columns present), so a pass costs
    one job. Every `rewrite_every` passes the survivors are written out and later passes
    read that smaller table; boxes only narrow, so this changes no result.
    """
    columns = list(columns)
    box: dict[str, tuple[float, float]] = {}
    prev_rows = df.count()
    for k in count(1):  # each pass but the last removes a row, so this ends
        if box and rewrite_every and k % rewrite_every == 0:
            df = materialize(range_filter(df, box), "trim_survivors")
        state = range_filter(df, box) if box else df
        fitted = fit_cleaning(state, [], columns, exact=True, low_q=low_q, high_q=high_q)
        rows = min(fitted.counts[c] for c in columns)
        if k >= 2 and rows == prev_rows:
            return state, k - 1
        if k >= 2 and rows == 0:
            return state, k
        if k >= 2:
            prev_rows = rows
        for c in columns:
            lo, hi = fitted.bounds[c]
            old = box.get(c)
            box[c] = (lo, hi) if old is None else (max(old[0], lo), min(old[1], hi))


def convert_units(df: DataFrame) -> DataFrame:
    """Age in days to whole years (double); height in cm to `height_m`, two decimals."""
    cols = []
    for c in df.columns:
        if c == "age":
            cols.append(age_in_years("age").alias("age"))
        elif c == "height":
            cols.append(height_in_metres("height").alias("height_m"))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def derive_measures(df: DataFrame) -> DataFrame:
    """Add body mass index and mean arterial pressure from weight, height_m and pressures."""
    return df.withColumn("bmi", body_mass_index("weight", "height_m")).withColumn(
        "mean_ap", mean_arterial_pressure("ap_hi", "ap_lo")
    )


def prepared_projection(df: DataFrame, key: str = KEY, label: str | None = LABEL) -> DataFrame:
    """Select the prepared layout: key, seven codes and measures, bmi, mean_ap, label as double."""
    cols = [F.col(key)] + [F.col(c) for c in PREPARED_COLUMNS[1:-1]]
    if label is not None:
        cols.append(F.col(label).cast("double").alias(label))
    return df.select(*cols)


def prepare_patients(
    current: DataFrame,
    exact: bool = True,
    trim_every_column: bool = False,
    median_error: float = 0.0005,
    bound_error: float = 0.005,
) -> tuple[DataFrame, CleaningParams]:
    """Current check-ups to the model-ready table, plus the fitted cleaning parameters.

    Drops unlabelled rows, converts units, fills the 11 feature fields with lower
    medians, trims age, height_m, weight, ap_hi and ap_lo to their [2.5%, 97.5%]
    quantiles of the filled table, and derives bmi and mean_ap. With
    `trim_every_column`, the label is kept even when NULL and is filled and trimmed
    like every other column, and all 12 columns are trimmed.
    """
    if trim_every_column:
        base = current.withColumn(LABEL, F.col(LABEL).cast("double"))
        fill_cols = FILLED_PREPARED + [LABEL]
        trim_cols = FILLED_PREPARED + [LABEL]
    else:
        base = current.where(F.col(LABEL).isNotNull())
        fill_cols = FILLED_PREPARED
        trim_cols = TRIMMED_PREPARED
    converted = convert_units(base.select(KEY, *RAW_COLUMNS))
    params = fit_cleaning(converted, fill_cols, trim_cols, exact=exact,
                          median_error=median_error, bound_error=bound_error)
    cleaned = range_filter(apply_fill(converted, params.fills), params.bounds)
    return prepared_projection(derive_measures(cleaned)), params


def fit_preparation(current: DataFrame, exact: bool = True) -> CleaningParams:
    """The cleaning parameters of `prepare_patients` alone."""
    base = current.where(F.col(LABEL).isNotNull())
    converted = convert_units(base.select(KEY, *RAW_COLUMNS))
    return fit_cleaning(converted, FILLED_PREPARED, TRIMMED_PREPARED, exact=exact)


def apply_preparation(
    rows: DataFrame, params: CleaningParams, key: str = KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Prepare raw rows for scoring with fitted fill values: convert, fill, derive; no trimming.

    No row is dropped; the label, if present, may stay NULL. `keep` names extra
    columns carried through unchanged.
    """
    raw = [c for c in RAW_COLUMNS if c in rows.columns]
    converted = convert_units(rows.select(*keep, key, *raw))
    filled = apply_fill(converted, {c: v for c, v in params.fills.items() if c in converted.columns})
    derived = derive_measures(filled)
    cols = [F.col(c) for c in keep] + [F.col(key)] + [F.col(c) for c in PREPARED_COLUMNS[1:-1]]
    if LABEL in rows.columns:
        cols.append(F.col(LABEL).cast("double").alias(LABEL))
    return derived.select(*cols)
