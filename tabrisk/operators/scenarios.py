"""What-if scenarios: every profile crossed with every value of a sweep grid.

The result holds every pair of profile and value by definition. Spark picks the side it
sends around by size; for the usual grids of a few dozen values that is the grid. Derived measures are recomputed from the changed fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.functions.units import body_mass_index, mean_arterial_pressure
from tabrisk.schema import FEATURES

# Columns a sweep may change, in prepared units.
SWEEPABLE = ["age", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active"]


def expand_scenarios(
    prepared_profiles: DataFrame, values: DataFrame, key: str = "profile_id", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per (profile, sweep value) with the swept column replaced ('absolute') or
    shifted ('offset'), and bmi and mean_ap recomputed.

    `prepared_profiles` holds the prepared features plus weight, height_m, ap_hi and ap_lo;
    `values` holds (column_name, mode, value) of one grid, or of several whose names `keep`
    carries along. `keep` may also name `own_value` and `new_value`, the swept column before
    and after the change.
    """
    labels = [c for c in keep if c in values.columns and c not in ("column_name", "mode", "value")]
    crossed = prepared_profiles.crossJoin(values.select(*labels, "column_name", "mode", "value"))
    types = {f.name: f.dataType for f in prepared_profiles.schema.fields}
    cols = {}
    for c in SWEEPABLE:
        base = F.col(c)
        shifted = F.when(F.col("mode") == "offset", base + F.col("value")).otherwise(F.col("value"))
        swept = F.when(F.col("column_name") == c, shifted.cast(types[c])).otherwise(base)
        cols[c] = swept
    swept_value = {
        "own_value": F.coalesce(*[F.when(F.col("column_name") == c, F.col(c).cast("double")) for c in SWEEPABLE]),
        "new_value": F.coalesce(*[F.when(F.col("column_name") == c, cols[c].cast("double")) for c in SWEEPABLE]),
    }
    changed = crossed.select(
        key, "value", "gender", "height_m", *[cols[c].alias(c) for c in SWEEPABLE],
        *[swept_value.get(c, F.col(c)).alias(c) for c in keep],
    )
    derived = changed.select(
        key, "value", *keep, *[c for c in FEATURES[:7]],
        body_mass_index("weight", "height_m").alias("bmi"),
        mean_arterial_pressure("ap_hi", "ap_lo").alias("mean_ap"),
    )
    return derived
