"""Streams reproduce their batch results whatever the arrival order, batch size and restarts."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tabrisk.operators.versions import current_versions
from tabrisk.operators import metrics
from tabrisk.plans import inputs
from tabrisk.schema import INTAKE_SCHEMA, SCORE_LOG_SCHEMA
from tabrisk.sources import intake
from tabrisk.streaming.batch_table import table_stream
from tabrisk.streaming.ingest import IntakeStream
from tabrisk.streaming.scoring import RunMetrics
from tests.conftest import data_root


def rows_of(df):
    def canon(v):
        return "nan" if isinstance(v, float) and v != v else v

    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def spread_into_files(df, parts, seed, late=None):
    """Split `df` into `parts` random chunks in a shuffled order; rows matching `late` come last."""
    tagged = df.withColumn("_c", F.floor(F.rand(seed) * parts).cast("int"))
    if late is not None:
        tagged = tagged.withColumn("_c", F.when(late, F.lit(parts)).otherwise(F.col("_c")))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    if late is not None:
        order.append(parts)
    tagged = tagged.persist()
    return [tagged.where(F.col("_c") == c).drop("_c") for c in order]


def write_chunk(spark, chunk, schema, folder, i):
    os.makedirs(folder, exist_ok=True)
    tmp = os.path.join(folder, "_tmp")
    chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
    src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, src), os.path.join(folder, f"part-{i:04d}.parquet"))


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def test_intake_lines_wait_for_late_headers(spark, small):
    lines = inputs.intake_lines(spark, small)
    run = tempfile.mkdtemp(prefix="run-")
    src, out = os.path.join(run, "in"), os.path.join(run, "out")
    chunks = spread_into_files(lines, 4, seed=5, late=F.col("line_no") == 1)
    for i, c in enumerate(chunks):
        write_chunk(spark, c, INTAKE_SCHEMA, src, i)
    job = IntakeStream(spark, out)
    job.run(table_stream(spark, src, INTAKE_SCHEMA, files_per_trigger=1), os.path.join(out, "_ck"))
    want = intake.valid_rows(intake.classify_lines(lines))
    assert rows_of(job.valid_rows()) == rows_of(want)


def test_run_metrics_ignore_repeated_deliveries(spark, small):
    log = inputs.score_log(spark, small)
    run = tempfile.mkdtemp(prefix="run-")
    src, out = os.path.join(run, "in"), os.path.join(run, "out")
    chunks = spread_into_files(log.unionByName(log.limit(50)), 5, seed=9)
    for i, c in enumerate(chunks):
        write_chunk(spark, c, SCORE_LOG_SCHEMA, src, i)
    job = RunMetrics(spark, out)
    job.run(table_stream(spark, src, SCORE_LOG_SCHEMA, files_per_trigger=1), os.path.join(out, "_ck"))
    want = metrics.metrics_table(metrics.scored_rows(log))
    got = job.table().select(*want.columns)
    g = {r.run_id: r for r in got.collect()}
    w = {r.run_id: r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in g:
        for a, b in zip(g[k], w[k]):
            assert (a is None and b is None) or abs(a - b) < 1e-12


class FailingOnce(IntakeStream):
    """Fails inside micro-batch 1 after writing its rows, the first time only."""

    failed = False

    def process(self, batch, batch_id):
        if batch_id == 1 and not FailingOnce.failed:
            # A partial write, as a crash mid-batch would leave behind.
            self.rows.write(batch.limit(3), batch_id)
            FailingOnce.failed = True
            raise RuntimeError("stopped inside a micro-batch")
        super().process(batch, batch_id)


def test_stop_inside_a_batch_then_restart(spark, small):
    lines = inputs.intake_lines(spark, small)
    run = tempfile.mkdtemp(prefix="run-")
    src, out = os.path.join(run, "in"), os.path.join(run, "out")
    for i, c in enumerate(spread_into_files(lines, 3, seed=11)):
        write_chunk(spark, c, INTAKE_SCHEMA, src, i)
    checkpoint = os.path.join(out, "_ck")
    with pytest.raises(Exception):
        FailingOnce(spark, out).run(table_stream(spark, src, INTAKE_SCHEMA, files_per_trigger=1), checkpoint)
    job = IntakeStream(spark, out)
    job.run(table_stream(spark, src, INTAKE_SCHEMA, files_per_trigger=1), checkpoint)
    want = intake.valid_rows(intake.classify_lines(lines))
    assert rows_of(job.valid_rows()) == rows_of(want)


def test_jobs_read_tables_of_one_file_and_of_many(spark, small_dir, tmp_path):
    from tabrisk.plans import cleaning_jobs
    from tabrisk.streaming import jobs

    table = spark.read.parquet(os.path.join(small_dir, "checkups.parquet"))
    table.repartition(5).write.parquet(f"{tmp_path}/checkups.parquet")
    want = rows_of(cleaning_jobs.current_checkups(spark, small_dir))
    assert rows_of(jobs.stream_current_checkups_job(spark, small_dir)) == want
    assert rows_of(jobs.stream_current_checkups_job(spark, str(tmp_path))) == want
