"""Comparing model runs on the records that both have scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators import metrics
from tabrisk.session import materialize

PAIR = ["run_a", "run_b"]


def compare_runs(scored: DataFrame) -> DataFrame:
    """Both AUCs of every two runs, and the standard error of their difference.

    `scored` has run_id, record_id, label and score, one row for each run and record. A positive
    is placed in a run by the share of negatives that score lower, a negative by the share of
    positives that score higher, ties counting half. The mean placement of the positives is the
    AUC, and the variance of each record's change of placement gives the error (DeLong and
    others, 1988). Only records that both runs scored with equal labels count; pairs without
    any have no row.
    """
    first = scored.select(F.col("run_id").alias("run_a"), "record_id", "label", F.col("score").alias("a"))
    second = scored.select(F.col("run_id").alias("run_b"), "record_id", "label", F.col("score").alias("b"))
    pairs = materialize(first.join(second, ["record_id", "label"]).where("run_a < run_b"), "run_pairs")

    sides = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("score")) for s in ("a", "b")])).alias("s")
    group = [*PAIR, "side"]
    groups = materialize(metrics.score_groups(pairs.select(*PAIR, "label", sides).select(*PAIR, "label", "s.*"), group), "score_groups")
    running = metrics.descending_running_totals(groups, group).join(metrics.class_totals(groups, group), group)
    lower = F.try_divide(F.col("N") - F.col("cum_neg") + F.col("neg") / 2, F.col("N"))
    higher = F.try_divide(F.col("cum_pos") - F.col("pos") / 2, F.col("P"))
    places = running.select(*group, "score", F.array(higher, lower).alias("places"))

    placed = pairs
    for side in ("a", "b"):
        own = places.where(F.col("side") == side).select(*PAIR, F.col("score").alias(side), F.col("places").alias(f"places_{side}"))
        placed = placed.join(own, [*PAIR, side])
    is_case = F.col("label") == 1.0
    place = {side: F.get(f"places_{side}", F.when(is_case, 1).otherwise(0)) for side in ("a", "b")}
    change = place["a"] - place["b"]
    summed = placed.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_case).alias("P"), F.count_if(~is_case).alias("N"),
        *[F.avg(F.when(is_case, place[side])).alias(f"auc_{side}") for side in ("a", "b")],
        F.var_samp(F.when(is_case, change)).alias("v1"), F.var_samp(F.when(~is_case, change)).alias("v0"),
    )
    error = F.when((F.col("P") > 1) & (F.col("N") > 1), F.sqrt(F.col("v1") / F.col("P") + F.col("v0") / F.col("N")))
    return summed.select(*PAIR, "records", "auc_a", "auc_b", error.alias("std_error"))
