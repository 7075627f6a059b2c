"""Exactly-once loading of delivered files, across reruns and stops."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabrisk.plans import inputs
from tabrisk.plans.intake_jobs import upsert_intake_into_checkups_job
from tabrisk.sources import intake
from tabrisk.sources.loader import IntakeTable
from tabrisk.sources.run_tables import RunTables
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def expected_rows(spark, small):
    lines = inputs.intake_lines(spark, small)
    base_files = inputs.checkups(spark, small).select("source_file").distinct()
    new = lines.join(base_files, "source_file", "left_anti")
    return intake.valid_rows(intake.classify_lines(new)).count()


def stop_after(monkeypatch, step):
    """Let runs end with an error once they have written `step`."""
    write = RunTables.write

    def write_and_stop(self, run, name, df):
        out = write(self, run, name, df)
        if name == step:
            raise InterruptedError(step)
        return out

    monkeypatch.setattr(RunTables, "write", write_and_stop)


@pytest.mark.parametrize("stop", [None, "rows", "quarantine", "ledger"])
def test_stop_and_rerun_appends_each_line_once(spark, small, stop, monkeypatch):
    table = IntakeTable(spark, tempfile.mkdtemp(prefix="run-"))
    lines = inputs.intake_lines(spark, small)
    base = inputs.checkups(spark, small)
    if stop is not None:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            stop_after(patch, stop)
            table.append_new_files(lines, base)
        assert table.rows() is None and table.quarantined() is None and table.ledger() is None
    table.append_new_files(lines, base)
    again = table.append_new_files(lines, base)
    assert again.count() == 0
    total = table.rows()
    assert total.count() == expected_rows(spark, small)
    assert total.select("source_file", "line_no").distinct().count() == total.count()
    new = lines.join(base.select("source_file").distinct(), "source_file", "left_anti")
    assert table.quarantined().count() == intake.quarantine(intake.classify_lines(new)).count() > 0
    assert table.ledger().count() == new.select("source_file").distinct().count()
    site = total.select(F.split_part("source_file", F.lit("/"), F.lit(2)).alias("s"), "site_code")
    assert site.where("s <> site_code").count() == 0


def test_merge_replaces_the_table_and_survives_a_stop(spark, small, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    first = upsert_intake_into_checkups_job(spark, small, root)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        stop_after(patch, "current")
        upsert_intake_into_checkups_job(spark, small, root)
    again = upsert_intake_into_checkups_job(spark, small, root)
    runs = RunTables(spark, root)
    assert runs.finished().count() == 2
    assert runs.latest("quarantine").count() > 0
    for table in (again, runs.latest("current")):
        assert table.count() == first.count() and table.exceptAll(first).isEmpty()


def test_header_rules(spark):
    # Made-up delivery: reordered upper-case header with a byte-order mark, a repeated
    # header, a blank line, a decimal comma, a CR ending and a short line.
    rows = [
        ("f/A/1.csv", 1, "\ufeffID; WEIGHT;age;gender;height;ap_hi;ap_lo;cholesterol;gluc;smoke;alco;active;cardio\r"),
        ("f/A/1.csv", 2, "7;70.5;15000;1;170;120;80;1;1;0;0;1;0\r"),
        ("f/A/1.csv", 3, "id;weight;age;gender;height;ap_hi;ap_lo;cholesterol;gluc;smoke;alco;active;cardio"),
        ("f/A/1.csv", 4, "   "),
        ("f/A/1.csv", 5, "8;70,5;15000;1;170;120;80;1;1;0;0;1;0"),
        ("f/A/1.csv", 6, "9;nan;15000;1;;120;80;1;1;0;0;1;"),
        ("f/A/1.csv", 7, "10;71;15000;1;170"),
        ("f/B/2.csv", 1, "id;age;age;height;weight;ap_hi;ap_lo;cholesterol;gluc;smoke;alco;active;cardio"),
        ("f/B/2.csv", 2, "11;15000;1;170;70;120;80;1;1;0;0;1;0"),
    ]
    df = spark.createDataFrame(
        [(f, n, line, None) for f, n, line in rows],
        "source_file string, line_no long, line string, received_at timestamp",
    )
    c = {(r.source_file, r.line_no): r for r in intake.classify_lines(df).collect()}
    assert c[("f/A/1.csv", 2)].status == "valid"
    assert c[("f/A/1.csv", 2)].weight == 70.5 and c[("f/A/1.csv", 2)].age == 15000
    assert c[("f/A/1.csv", 3)].status == "skipped"
    assert c[("f/A/1.csv", 4)].status == "skipped"
    assert c[("f/A/1.csv", 5)].status == "invalid"
    six = c[("f/A/1.csv", 6)]
    assert six.status == "valid" and six.height is None and six.cardio is None and six.weight != six.weight
    assert c[("f/A/1.csv", 7)].status == "invalid"
    assert c[("f/B/2.csv", 2)].status == "invalid"
    report = {r.source_file: r for r in intake.file_report(intake.classify_lines(df), intake.file_headers(df)).collect()}
    a = report["f/A/1.csv"]
    assert (a.lines, a.header_ok, a.valid, a.skipped, a.invalid) == (7, True, 2, 2, 2)
    assert report["f/B/2.csv"].header_ok is False and report["f/B/2.csv"].valid == 0
