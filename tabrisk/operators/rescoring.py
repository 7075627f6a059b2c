"""Looking back at logged scores: what was known when they were made, and what is known now."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabrisk.operators import metrics
from tabrisk.schema import KEY, LABEL, RAW_FEATURES, VERSION_ORDER


def inputs_at_scoring(log: DataFrame, checkups: DataFrame, current: DataFrame) -> DataFrame:
    """Per run and record: the record's version known at scoring time, and its fields corrected since.

    The version known is the latest received up to `scored_at`; its fields are null if none had
    arrived. `changed` lists the measurements that differ in the record's current row, null if no
    version was known. Only versions of scored records are shuffled with the log, without their
    labels, and the latest is picked by an aggregate that starts within each task.
    """
    scores = log.groupBy("run_id", KEY).agg(F.max("scored_at").alias("scored_at"))
    fields = [*RAW_FEATURES, *VERSION_ORDER]
    versions = checkups.select(KEY, *fields).distinct()
    known = (
        scores.join(versions, KEY)
        .where("received_at <= scored_at")
        .groupBy("run_id", KEY)
        .agg(F.max_by(F.struct(*fields), F.struct(*VERSION_ORDER)).alias("known"))
    )
    now = current.select(KEY, F.struct(*RAW_FEATURES).alias("now"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"known.{c}").eqNullSafe(F.col(f"now.{c}")), c) for c in RAW_FEATURES]))
    compared = known.join(now, KEY).select("run_id", KEY, "known", differing.alias("changed"))
    return scores.join(compared, ["run_id", KEY], "left").select("run_id", KEY, "scored_at", *[F.col(f"known.{c}").alias(c) for c in fields], "changed")


def reevaluate_runs(log: DataFrame, current: DataFrame) -> DataFrame:
    """Each run's AUC with the labels logged at scoring time and with those of today.

    Scores without a probability are left out. `gained`, `lost` and `changed` count the rows
    whose label came, went or turned since. An AUC is null if a class is missing.
    """
    scores = log.where("probability IS NOT NULL").groupBy("run_id", KEY).agg(
        F.max("label").alias("logged"), F.max(F.get("probability", 1)).alias("score")
    )
    labelled = scores.join(current.select(KEY, F.col(LABEL).cast("double").alias("current")), KEY, "left")
    has_logged, has_current = F.col("logged").isNotNull(), F.col("current").isNotNull()
    counts = labelled.groupBy("run_id").agg(
        F.count("logged").alias("logged_rows"),
        F.count("current").alias("current_rows"),
        F.count_if(has_current & ~has_logged).alias("gained"),
        F.count_if(has_logged & ~has_current).alias("lost"),
        F.count_if(F.col("logged") != F.col("current")).alias("changed"),
    )
    stacked = labelled.unpivot(["run_id", "score"], ["logged", "current"], "side", "label").where("label IS NOT NULL")
    auc = metrics.roc_auc(stacked, ["run_id", "side"]).groupBy("run_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("auc"))).alias(f"auc_{side}") for side in ("logged", "current")]
    )
    return counts.join(auc, "run_id", "left")


def table_changes(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Keys added, removed or changed between two tables with equal columns and one row a key.

    `changed_columns` names the differing columns of a changed row; null equals null and NaN
    equals NaN. Rows that stayed the same are left out.
    """
    columns = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (
        old.join(new, key, "full_outer")
        .select(key, change.alias("change"), differing.alias("differing"))
        .where("change != 'changed' OR size(differing) > 0")
        .select(key, "change", F.when(F.col("change") == "changed", F.col("differing")).alias("changed_columns"))
    )


def differing_keys(before: DataFrame, after: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose row is in one table only or differs in any column; one row a key in each table.

    Rows are compared by 128 bits of hashes, so that wide rows need not be shuffled. Hashes skip
    nulls, so they also take which columns are null.
    """
    columns = [c for c in before.columns if c != key]
    values = [*[F.col(c).isNull() for c in columns], *columns]

    def hashed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values)).alias(name))

    return hashed(before, "old").join(hashed(after, "new"), key, "full_outer").where("NOT old <=> new").select(key)
