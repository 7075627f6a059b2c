"""Logged scores seen with what was known then and now, changes of the training table, and best what-if changes."""

import os

import pytest

from tabrisk.operators.rescoring import differing_keys, table_changes
from tabrisk.operators.cleaning import prepare_patients
from tests.compare import canonical


def by_record(df):
    return {r["record_id"]: dict(zip(df.columns, canonical([tuple(r)])[0])) for r in df.collect()}


def test_equal_tables_have_no_changes(spark):
    rows = spark.createDataFrame([(1, None, float("nan")), (2, "a", 1.0), (None, "b", 2.0)], "record_id long, a string, b double")
    assert table_changes(rows.where("record_id > 0"), rows.where("record_id > 0")).count() == 0


def test_rows_differ_also_where_a_value_only_changes_its_column(spark):
    schema = "record_id long, a int, b int, c double"
    before = spark.createDataFrame([(1, 5, None, 1.0), (2, 5, 5, float("nan")), (3, None, None, 0.0), (4, 1, 1, 1.0)], schema)
    after = spark.createDataFrame([(1, None, 5, 1.0), (2, 5, 5, float("nan")), (3, None, None, None), (5, 1, 1, 1.0)], schema)
    assert sorted(r["record_id"] for r in differing_keys(before, after).collect()) == [1, 3, 4, 5]
