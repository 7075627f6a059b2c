"""A folder that keeps the model in use together with what is needed to prepare rows for it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from tabrisk.operators.cleaning import CleaningParams
from tabrisk.operators.models import FittedClassifier
from tabrisk.schema import FEATURES
from tabrisk.sources.run_tables import RunTables


@dataclass
class StoredForest:
    """A fitted forest, the fill values of its training table and that table's rows."""

    model: FittedClassifier
    params: CleaningParams
    prepared_rows: int


class ForestStore:
    """The forest in use. A new one replaces it as a whole: a save that stops halfway changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = RunTables(spark, root)

    def save(self, forest: StoredForest) -> None:
        run = uuid.uuid4().hex
        forest.model.model.save(f"{self.runs.path('forest', run)}/model")
        fills = [(c, float(v), forest.prepared_rows) for c, v in forest.params.fills.items()]
        self.runs.write(run, "fills", self.spark.createDataFrame(fills, "column string, fill double, prepared_rows long"))
        self.runs.finish(run)

    def load(self) -> StoredForest | None:
        """The forest last saved, or None if there is none yet."""
        fills = self.runs.latest("fills")
        if fills is None:
            return None
        run = self.runs.finished().orderBy("number", ascending=False).first()["run"]
        model = RandomForestClassificationModel.load(f"{self.runs.root}/forest/run={run}/model")
        rows = fills.collect()
        params = CleaningParams(fills={r["column"]: r["fill"] for r in rows})
        return StoredForest(FittedClassifier("random_forest", model, list(FEATURES)), params, rows[0]["prepared_rows"])
