"""Data-quality summaries of check-up deliveries per sending clinic.

The delivery reports count each loaded line once (lines loaded twice collapse on
(source_file, line_no)) and are hash aggregates with a map-side partial step, so a
clinic sending a large share of all rows is reduced inside each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.schema import LABEL, RAW_COLUMNS

# Plausible ranges of raw values (units as delivered: days, cm, kg, mmHg); values
# outside them are typing or unit errors, such as ages given in years.
PLAUSIBLE = {
    "age": (3650, 43830),
    "height": (100, 250),
    "weight": (20.0, 300.0),
    "ap_hi": (50, 300),
    "ap_lo": (30, 200),
}
# A check-up received more than this many days after the examination counts as late.
LATE_DAYS = 7


def _lines(checkups: DataFrame) -> DataFrame:
    """One row per loaded line."""
    return checkups.dropDuplicates(["source_file", "line_no"])


def _any_missing():
    cond = F.lit(False)
    for c in RAW_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond | F.isnan("weight")


def _implausible():
    cond = F.lit(False)
    for c, (lo, hi) in PLAUSIBLE.items():
        outside = (F.col(c) < lo) | (F.col(c) > hi)
        if c == "weight":
            # NaN is a missing weight, not an implausible one.
            outside = ~F.isnan(F.col(c)) & outside
        cond = cond | F.coalesce(outside, F.lit(False))
    return cond | F.coalesce(F.col("ap_lo") > F.col("ap_hi"), F.lit(False))


def site_quality(checkups: DataFrame) -> DataFrame:
    """Per clinic: lines, distinct records, and the shares of lines with a missing value
    or an implausible value (outside PLAUSIBLE, or diastolic above systolic)."""
    lines = _lines(checkups)
    per_site = lines.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.count_if(_any_missing()).alias("_missing"),
        F.count_if(_implausible()).alias("_implausible"),
    )
    return per_site.select(
        "site_code", "rows", "records",
        (F.col("_missing") / F.col("rows")).alias("missing_share"),
        (F.col("_implausible") / F.col("rows")).alias("implausible_share"),
    )


def late_arrivals(checkups: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per clinic and UTC examination month: lines with a known examination time, mean and
    maximum days from examination to receipt, and lines received more than `late_days` late."""
    lines = _lines(checkups).where(F.col("examined_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("examined_at")) / F.lit(86_400_000_000.0)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("examined_at") / F.lit(86400)).cast("int"))
    dated = lines.select("site_code", F.trunc(day, "month").alias("exam_month"), delay.alias("delay_days"))
    return dated.groupBy("site_code", "exam_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > late_days).alias("late_rows"),
    )


def excess_cases(patients: DataFrame, site: str = "site_code", strata: Sequence[str] = ("age", "gender"),
                 label: str = LABEL) -> DataFrame:
    """Per clinic: patients, cases, the cases expected from its patients' strata, and their ratio.

    A patient's expected chance is the share of cases in their stratum over all clinics. Rows are
    counted per clinic and stratum first, so everything after works on those few counts.
    """
    counts = patients.groupBy(site, *strata).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("c")
    )
    stratum = Window.partitionBy(*strata)
    chance = F.sum("c").over(stratum) / F.sum("n").over(stratum)
    per_site = counts.withColumn("e", F.col("n") * chance).groupBy(site).agg(
        F.sum("n").alias("patients"), F.sum("c").alias("cases"), F.sum("e").alias("expected")
    )
    return per_site.withColumn("ratio", F.when(F.col("expected") > 0, F.col("cases") / F.col("expected")))
