"""The current check-up table as a stream of small batches that is folded together now and then.

Each micro-batch writes the record versions it brings into a folder of its own. A compaction
merges them with the compact table into a new one and names the last batch it holds. Readers
take the last finished compact table and the batches after it. So a compaction can stop at any
point: until it has finished, readers and the next compaction see the old table and its batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabrisk.operators.versions import current_versions
from tabrisk.schema import CHECKUP_COLUMNS
from tabrisk.sources.run_tables import RunTables
from tabrisk.streaming.batch_table import BatchTable, run_until_caught_up


class CompactedCheckups:
    """One row per record, kept up to date from a stream and compacted every few batches.

    Folders that a compaction has replaced are deleted if this object wrote them. Those of
    earlier sessions are no longer read; `outdated` lists them for whoever owns the folder.
    """

    def __init__(self, spark: SparkSession, root: str, every: int = 10):
        self.spark = spark
        self.every = every
        self.batches = BatchTable(spark, root, "batches")
        self.tables = RunTables(spark, f"{root.rstrip('/')}/compact")
        self._written: set[str] = set()

    def _compact(self) -> tuple[DataFrame | None, int]:
        """The compact table and the last batch it holds; None and -1 before the first."""
        upto = self.tables.latest("upto")
        return (None, -1) if upto is None else (self.tables.latest("current"), upto.first()["batch"])

    def _stored(self) -> DataFrame | None:
        """All stored versions, compact and newer ones."""
        table, upto = self._compact()
        newer = self.batches.read()
        parts = [] if table is None else [table.select(*CHECKUP_COLUMNS)]
        if newer is not None:
            parts.append(newer.where(F.col("batch_id") > upto).select(*CHECKUP_COLUMNS))
        return None if not parts else parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's versions, one per record, and compact if it is time to.

        A batch that is run again after a stop brings the same rows, so it makes no difference
        whether the compact table holds them already.
        """
        self._written.add(f"{self.batches.path}/batch_id={batch_id}")
        self.batches.write(current_versions(batch.select(*CHECKUP_COLUMNS)), batch_id)
        if (batch_id + 1) % self.every == 0:
            self.compact()

    def compact(self) -> None:
        """Fold everything stored so far into one row per record. Without newer batches nothing changes."""
        before, upto = self._compact()
        newer = self.batches.read()
        last = None if newer is None else newer.agg(F.max("batch_id")).first()[0]
        if last is None or last <= upto:
            return
        replaced = [path for path in self.outdated(last) if path in self._written]
        run = uuid.uuid4().hex
        self._written.add(self.tables.path("current", run))
        self.tables.write(run, "current", current_versions(self._stored()))
        self.tables.write(run, "upto", self.spark.createDataFrame([(int(last),)], "batch long"))
        self.tables.finish(run)
        for path in replaced:
            self._folder(path)[0].delete(self._folder(path)[1], True)
            self._written.discard(path)

    def _folder(self, path: str):
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()), place

    def outdated(self, upto: int | None = None) -> list[str]:
        """Stored folders that a compact table up to batch `upto` replaces, by default the present one."""
        names = []
        for parent in (self.batches.path, f"{self.tables.root}/current"):
            files, place = self._folder(parent)
            if files.exists(place):
                names += [(parent, f.getPath().getName()) for f in files.listStatus(place) if f.isDirectory()]
        now = None
        if upto is None:
            upto = self._compact()[1]
            last = self.tables.finished().orderBy(F.desc("number")).first()
            now = None if last is None else f"run={last['run']}"
        old = [n for n in names if (n[1].startswith("run=") and n[1] != now) or (n[1].startswith("batch_id=") and int(n[1][9:]) <= upto)]
        return [f"{parent}/{name}" for parent, name in old]

    def run(self, source: DataFrame, checkpoint: str) -> None:
        run_until_caught_up(source.select(*CHECKUP_COLUMNS), self.process, checkpoint)

    def current(self) -> DataFrame | None:
        """One row per record: its latest version among all that have arrived."""
        stored = self._stored()
        return None if stored is None else current_versions(stored).select(*CHECKUP_COLUMNS)

    def compacted(self) -> DataFrame | None:
        """The compact table alone, as the last compaction left it."""
        table = self._compact()[0]
        return None if table is None else table.select(*CHECKUP_COLUMNS)
