"""Unit conversions and derived measures of a check-up record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

DAYS_PER_YEAR = 365.25


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through. Safe on any numeric column."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def missing(c, dtype=None) -> Column:
    """True when the value is NULL, or NaN for floating-point columns."""
    c = _col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def round_half_away(c, scale: int) -> Column:
    """Round to `scale` decimals, halves away from zero (Spark's ROUND is HALF_UP)."""
    return F.round(_col(c).cast("double"), scale)


def age_in_years(age_days) -> Column:
    """Days to the nearest whole year, halves away from zero; not floored."""
    return round_half_away(_col(age_days).cast("double") / F.lit(DAYS_PER_YEAR), 0)


def height_in_metres(height_cm) -> Column:
    """Centimetres to metres, rounded to two decimals."""
    return round_half_away(_col(height_cm).cast("double") / F.lit(100.0), 2)


def body_mass_index(weight_kg, height_m) -> Column:
    """kg / m^2, unrounded. NULL (never an error) for a NULL input, NaN weight or zero height."""
    h = _col(height_m).cast("double")
    return F.try_divide(nan_to_null(_col(weight_kg).cast("double")), h * h)


def mean_arterial_pressure(ap_hi, ap_lo) -> Column:
    """(2 x diastolic + systolic) / 3 as an unrounded double; NULL if either is NULL."""
    return (F.lit(2.0) * _col(ap_lo).cast("double") + _col(ap_hi).cast("double")) / F.lit(3.0)
