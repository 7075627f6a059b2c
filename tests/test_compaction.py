"""Compacting the current table of a stream changes nothing that readers see."""

import os

import pytest
from pyspark.sql import functions as F

from tabrisk.operators.versions import current_versions
from tabrisk.plans import inputs
from tabrisk.schema import CHECKUP_SCHEMA
from tabrisk.streaming.batch_table import table_stream
from tabrisk.streaming.compaction import CompactedCheckups
from tests.test_streams import rows_of, spread_into_files, write_chunk


@pytest.fixture(scope="module")
def arriving(spark, small_dir, tmp_path_factory):
    base = inputs.checkups(spark, small_dir)
    folder = str(tmp_path_factory.mktemp("arriving"))
    for i, chunk in enumerate(spread_into_files(base, 6, seed=4)):
        write_chunk(spark, chunk, CHECKUP_SCHEMA, folder, i)
    return folder, rows_of(current_versions(base))


def stream(spark, folder):
    return table_stream(spark, folder, CHECKUP_SCHEMA, files_per_trigger=1)


def folders(job):
    out = []
    for parent in (job.batches.path, f"{job.tables.root}/current"):
        out += [n for n in os.listdir(parent) if "=" in n] if os.path.isdir(parent) else []
    return sorted(out)


@pytest.mark.parametrize("every", [1, 2, 4])
def test_same_table_however_often_it_is_compacted(spark, arriving, tmp_path, every):
    folder, want = arriving
    job = CompactedCheckups(spark, str(tmp_path), every)
    job.run(stream(spark, folder), f"{tmp_path}/_checkpoint")
    assert rows_of(job.current()) == want
    job.compact()
    assert rows_of(job.compacted()) == want and rows_of(job.current()) == want
    assert len(folders(job)) == 1 and job.outdated() == []
    before = folders(job)
    job.compact()
    assert folders(job) == before


class Stopping(CompactedCheckups):
    """Stops at the n-th step of a compaction, the first time only."""

    step = 0
    stopped = False

    def compact(self):
        if not Stopping.stopped:
            left = [self.step]

            def counted(call):
                def run(*args, **kwargs):
                    if left[0] == 0:
                        Stopping.stopped = True
                        raise RuntimeError("stopped inside a compaction")
                    left[0] -= 1
                    return call(*args, **kwargs)

                return run

            self.tables.write, self.tables.finish, self._folder = map(counted, (self.tables.write, self.tables.finish, self._folder))
        super().compact()


@pytest.mark.parametrize("step", [0, 3, 4, 5, 6, 8])
def test_a_stop_inside_a_compaction_loses_and_doubles_nothing(spark, arriving, tmp_path, step):
    folder, want = arriving
    Stopping.step, Stopping.stopped = step, False
    with pytest.raises(Exception):
        Stopping(spark, str(tmp_path), 3).run(stream(spark, folder), f"{tmp_path}/_checkpoint")
    assert Stopping.stopped
    job = CompactedCheckups(spark, str(tmp_path), 3)
    job.run(stream(spark, folder), f"{tmp_path}/_checkpoint")
    job.compact()
    assert rows_of(job.compacted()) == want


def test_an_older_version_after_a_compaction_replaces_nothing(spark, small_dir, tmp_path):
    base = inputs.checkups(spark, small_dir)
    newest = current_versions(base)
    job = CompactedCheckups(spark, str(tmp_path))
    job.process(newest, 0)
    job.compact()
    job.process(base.where(F.col("record_id") % 2 == 0), 1)
    assert rows_of(job.current()) == rows_of(newest)


def test_nothing_has_arrived(spark, tmp_path):
    job = CompactedCheckups(spark, str(tmp_path))
    job.compact()
    assert job.current() is None and job.compacted() is None
