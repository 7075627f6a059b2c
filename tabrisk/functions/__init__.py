"""Column expressions: unit conversions, derived measures and seeded hashing.

Every function here returns a built-in Spark `Column`, so it stays inside
whole-stage code generation; none runs Python per row.
"""

from tabrisk.functions.units import (
    age_in_years,
    body_mass_index,
    height_in_metres,
    mean_arterial_pressure,
    missing,
    nan_to_null,
    round_half_away,
)

__all__ = [
    "age_in_years",
    "body_mass_index",
    "height_in_metres",
    "mean_arterial_pressure",
    "missing",
    "nan_to_null",
    "round_half_away",
]
