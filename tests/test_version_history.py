"""Histories of records whose versions lie in several ranges."""

from tabrisk.operators import versions
from tabrisk.operators.versions import current_versions, current_versions_of_table, version_history
from tabrisk.session import materialize


def test_a_record_with_most_of_the_rows_is_numbered_across_ranges(spark):
    # Made-up versions: record 2 has nearly all of them, and changes a or b now and then.
    rows = [(1, 0, 5, None), (1, 1, 5, float("nan")), (None, 0, 1, 1.0), (3, 9, 7, float("nan")), (3, 10, 7, float("nan"))]
    rows += [(2, t, t // 7, None if t % 5 else float(t)) for t in range(400)]
    df = spark.createDataFrame(rows + rows[:100], "id long, t int, a int, b double").repartition(5)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        got = version_history(df, "id", ["t"], ["a", "b"]).collect()
    finally:
        spark.conf.unset(setting)

    same = lambda x, y: x == y or (x is not None and y is not None and x != x and y != y)
    expected, last = {}, {}
    for key, t, a, b in sorted(rows, key=lambda r: (r[0] or 0, r[1])):
        number, before = last.get(key, (0, None))
        changed = None if before is None else [n for n, x, y in zip("ab", before, (a, b)) if not same(x, y)]
        expected[key, t] = (number + 1, changed)
        last[key] = (number + 1, (a, b))
    assert len(got) == len(rows)
    assert {(r.id, r.t): (r.version, r.changed) for r in got} == expected


def test_current_versions_of_a_table_are_dealt_out_before_they_are_sorted(spark):
    # Made-up versions: record 7 has most of them.
    rows = [(i % 50, i, f"v{i}") for i in range(400)] + [(7, 1000 + i, None) for i in range(900)] + [(None, 1, "x"), (None, 2, "y")]
    df = spark.createDataFrame(rows, "id long, t int, a string").repartition(6)
    expected = sorted(current_versions(df, "id", ["t"]).collect(), key=str)
    for most in (10**6, 500):
        assert sorted(current_versions_of_table(df, "id", ["t"], most).collect(), key=str) == expected
    plan = current_versions_of_table(df, "id", ["t"])._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("SortAggregate") < plan.index("Exchange hashpartitioning(id")


def test_history_sends_rows_once_to_drop_copies_and_order_them(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(versions, "materialize", noted)
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (1, 2, 6)], "id long, t int, a int")
    assert versions.version_history(df, "id", ["t"], ["a"]).count() == 2
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_large_tables_are_dealt_out_into_more_tasks(spark):
    rows = spark.range(3000).selectExpr("id % 1000 AS id", "id AS t", "id AS v")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    many = current_versions_of_table(rows, "id", ["t"], rows_per_task=3000 // (3 * partitions))
    assert many.rdd.getNumPartitions() >= 3 * partitions
    assert {(r["id"], r["t"]) for r in many.collect()} == {(i, i + 2000) for i in range(1000)}
