"""Export files round-trip through the semicolon CSV reader with declared types."""

import os
import tempfile

from tabrisk.plans import inputs
from tabrisk.schema import RAW_COLUMNS
from tabrisk.sources.csv import read_patient_csv, write_patient_csv
from tests.conftest import data_root


def test_round_trip(spark):
    current = inputs.current_table(spark, os.path.join(data_root(), "sf0.001"))
    rows = current.select("record_id", *RAW_COLUMNS).where("weight IS NULL OR NOT isnan(weight)")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    write_patient_csv(rows, path)
    back = read_patient_csv(spark, path)
    assert back.schema == rows.schema
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
