"""Held-out quality metrics from (group, label, score, prediction) rows.

Counts (confusion cells) are one hash aggregate with a map-side partial step.
Rank metrics (ROC points, AUC) need running sums over scores in descending order.
A single window over a run's scores would put a whole run into one task, so the
running sum is bucketed: scores are cut into order-preserving buckets at global
approximate quantiles of the distinct scores, bucket totals give each bucket's
offset (a table of runs x buckets), and the window runs inside each bucket only.
Tied scores always share a bucket, so each distinct score is one ROC point.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabrisk.session import materialize

# Distinct scores per bucket above which the running sum is split into buckets.
ROWS_PER_BUCKET = 2_000_000
# Largest offsets table (groups x buckets) that is broadcast to the join.
BROADCAST_OFFSETS = 1_000_000


def scored_rows(score_log: DataFrame, key: Sequence[str] = ("run_id", "record_id")) -> DataFrame:
    """Logged scores usable for evaluation: copies counted once, NULL label or probability left out.

    score = P(class 1), the second element of the logged probability pair. Rows equal in
    `key` are copies of one delivery, so copies collapse with a hash aggregate on the key
    after the probability array is reduced to its score: the shuffle carries two keys and
    three doubles per row, and a run holding most rows still spreads over all tasks.
    """
    usable = score_log.where(F.col("label").isNotNull() & F.col("probability").isNotNull()).select(
        *key, "label", F.get("probability", 1).alias("score"), "prediction"
    )
    return usable.groupBy(*key).agg(
        F.max("label").alias("label"), F.max("score").alias("score"), F.max("prediction").alias("prediction")
    )


def _weight(weight: str | None):
    return F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")


def _wcount(cond, weight: str | None):
    return F.coalesce(F.sum(F.when(cond, _weight(weight))), F.lit(0)).cast("long")


def confusion_counts(scored: DataFrame, group: Sequence[str] = ("run_id",),
                     weight: str | None = None) -> DataFrame:
    """n, tp, fp, tn, fn per group; `weight` names a row-multiplicity column if rows are pre-counted."""
    lab, pred = F.col("label"), F.col("prediction")
    return scored.groupBy(*group).agg(
        _wcount(F.lit(True), weight).alias("n"),
        _wcount((lab == 1.0) & (pred == 1.0), weight).alias("tp"),
        _wcount((lab == 0.0) & (pred == 1.0), weight).alias("fp"),
        _wcount((lab == 0.0) & (pred == 0.0), weight).alias("tn"),
        _wcount((lab == 1.0) & (pred == 0.0), weight).alias("fn"),
    )


def confusion_matrix(counts: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    """Four rows per group, (label, prediction, n), empty cells with n = 0."""
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(c).alias("n"))
            for lab, pred, c in [(0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp")]
        ]
    )
    return counts.select(*group, F.inline(cells))


def _f1(tp, fp, fn):
    denom = F.lit(2.0) * tp + fp + fn
    return F.when(denom > 0, F.lit(2.0) * tp / denom).otherwise(F.lit(0.0))


def rate_metrics(counts: DataFrame) -> DataFrame:
    """Adds accuracy, f1_binary, f1_weighted, weighted_tpr and weighted_fpr to count rows."""
    tp, fp, tn, fn, n = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn", "n"))
    pos = tp + fn
    neg = tn + fp
    accuracy = F.when(n > 0, (tp + tn) / n)
    f1_pos = _f1(tp, fp, fn)
    f1_neg = _f1(tn, fn, fp)
    weighted_fpr = F.when((pos > 0) & (neg > 0), (pos * fp / neg + neg * fn / pos) / n)
    return counts.select(
        "*",
        accuracy.alias("accuracy"),
        f1_pos.alias("f1_binary"),
        F.when(n > 0, (pos * f1_pos + neg * f1_neg) / n).alias("f1_weighted"),
        accuracy.alias("weighted_tpr"),
        weighted_fpr.alias("weighted_fpr"),
    )


def score_groups(scored: DataFrame, group: Sequence[str] = ("run_id",),
                 weight: str | None = None) -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return scored.groupBy(*group, "score").agg(
        _wcount(F.col("label") == 1.0, weight).alias("pos"),
        _wcount(F.col("label") == 0.0, weight).alias("neg"),
    )


def _score_buckets(groups: DataFrame, buckets: int) -> DataFrame:
    """Adds an order-preserving `bucket` (higher scores, lower bucket) from global score cuts."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = groups.agg(F.percentile_approx("score", probs, 10_000).alias("c")).first()["c"] or []
    splits = [-math.inf] + sorted(set(float(c) for c in cuts if c is not None and not math.isnan(c))) + [math.inf]
    cut = Bucketizer(splits=splits, inputCol="score", outputCol="_b", handleInvalid="keep")
    top = len(splits) - 1
    return cut.transform(groups).withColumn("bucket", (F.lit(top) - F.col("_b")).cast("int")).drop("_b")


def descending_running_totals(
    groups: DataFrame,
    group: Sequence[str] = ("run_id",),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Adds cum_pos, cum_neg (rows with score >= this score) and next_pos, next_neg
    (counts at the next lower score, NULL for the lowest) to per-score groups.

    `groups` should be a written table: it is read for its size, its cut points,
    its bucket totals and the windows.
    """
    group = list(group)
    distinct = groups.count()
    buckets = max(1, math.ceil(distinct / rows_per_bucket))
    if buckets == 1:
        groups = groups.withColumn("bucket", F.lit(0))
    else:
        groups = _score_buckets(groups, buckets)
    keys = group + ["bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = groups.select(
        "*",
        F.sum("pos").over(running).alias("_lpos"),
        F.sum("neg").over(running).alias("_lneg"),
        F.lead("pos").over(in_bucket).alias("_npos"),
        F.lead("neg").over(in_bucket).alias("_nneg"),
    )
    if buckets == 1:
        return local.select(
            *group, "score", "pos", "neg",
            F.col("_lpos").alias("cum_pos"), F.col("_lneg").alias("cum_neg"),
            F.col("_npos").alias("next_pos"), F.col("_nneg").alias("next_neg"),
        )
    totals = groups.groupBy(*keys).agg(
        F.sum("pos").alias("bpos"),
        F.sum("neg").alias("bneg"),
        F.max_by(F.struct("pos", "neg"), "score").alias("first"),
    )
    across = Window.partitionBy(*group).orderBy("bucket")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("opos"),
        F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("oneg"),
        F.lead("first").over(across).alias("nfirst"),
    )
    n_offsets = offsets.count()
    if n_offsets <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    joined = local.join(offsets, keys)
    return joined.select(
        *group, "score", "pos", "neg",
        (F.col("opos") + F.col("_lpos")).alias("cum_pos"),
        (F.col("oneg") + F.col("_lneg")).alias("cum_neg"),
        F.coalesce(F.col("_npos"), F.col("nfirst.pos")).alias("next_pos"),
        F.coalesce(F.col("_nneg"), F.col("nfirst.neg")).alias("next_neg"),
    )


def class_totals(groups: DataFrame, group: Sequence[str] = ("run_id",)) -> DataFrame:
    return groups.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def roc_curve(scored: DataFrame, group: Sequence[str] = ("run_id",), thinned: bool = False,
              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """ROC points per group: a start row at +Infinity, then one row per distinct score.

    fp and tp count label-0 and label-1 rows with score >= threshold; fpr and tpr are
    NULL when their divisor is 0. With `thinned`, inner points whose (fp, tp) step in
    equals their step out are left out; the area is unchanged.
    """
    group = list(group)
    groups = materialize(score_groups(scored, group), "score_groups")
    run = descending_running_totals(groups, group, rows_per_bucket)
    totals = class_totals(groups, group)
    pts = run.join(F.broadcast(totals) if _small(totals) else totals, group)
    if thinned:
        first = (pts.cum_pos == pts.pos) & (pts.cum_neg == pts.neg)
        last = F.col("next_pos").isNull()
        same_step = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
        pts = pts.where(first | last | ~same_step)
    points = pts.select(*group, F.col("score").alias("threshold"),
                        F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp"), "P", "N")
    start = totals.select(*group, F.lit(float("inf")).alias("threshold"),
                          F.lit(0).cast("long").alias("fp"), F.lit(0).cast("long").alias("tp"), "P", "N")
    both = start.unionByName(points)
    return both.select(
        *group, "threshold", F.col("fp").cast("long").alias("fp"), F.col("tp").cast("long").alias("tp"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N").cast("double")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P").cast("double")).alias("tpr"),
    )


def roc_auc(scored: DataFrame, group: Sequence[str] = ("run_id",),
            rows_per_bucket: int = ROWS_PER_BUCKET, weight: str | None = None) -> DataFrame:
    """Area under the ROC curve per group, ties counting half; NULL with one class only."""
    group = list(group)
    groups = materialize(score_groups(scored, group, weight), "score_groups")
    run = descending_running_totals(groups, group, rows_per_bucket)
    above = F.col("cum_pos") - F.col("pos")
    part = run.groupBy(*group).agg(
        F.sum(F.col("neg").cast("double") * (above.cast("double") + F.col("pos") / F.lit(2.0))).alias("_u"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    pn = F.col("P").cast("double") * F.col("N").cast("double")
    return part.select(*group, F.when(pn > 0, F.col("_u") / pn).alias("auc"))


def metrics_table(scored: DataFrame, group: Sequence[str] = ("run_id",),
                  rows_per_bucket: int = ROWS_PER_BUCKET, weight: str | None = None) -> DataFrame:
    """Counts, accuracy, F1 scores, weighted rates and AUC per group in one row."""
    group = list(group)
    counted = materialize(
        scored.groupBy(*group, "score", "label", "prediction").agg(F.sum(_weight(weight)).alias("rows")), "score_counts"
    )
    rates = rate_metrics(confusion_counts(counted, group, "rows"))
    auc = roc_auc(counted, group, rows_per_bucket, "rows")
    return rates.join(auc, group, "left").select(
        *group, "n", "tp", "fp", "tn", "fn", "accuracy", "f1_binary", "f1_weighted",
        "weighted_tpr", "weighted_fpr", "auc",
    )


def _small(df: DataFrame) -> bool:
    """Per-group totals have one row per group; broadcast them unless groups are many."""
    return df.count() <= BROADCAST_OFFSETS


def calibration(scored: DataFrame, group: Sequence[str] = ("run_id",), bins: int = 10) -> DataFrame:
    """Per group and equal-width score bin of [0, 1]: rows, mean predicted probability and
    observed positive rate. A score of exactly 1 falls in the last bin; bins without rows
    are absent."""
    b = F.least(F.floor(F.col("score") * F.lit(bins)).cast("int"), F.lit(bins - 1))
    return scored.select(*group, b.alias("bin"), "score", "label").groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("observed_rate"),
    )
