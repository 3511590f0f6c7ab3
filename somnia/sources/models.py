"""Saving and loading a fitted pipeline (feature stages and classifier) as one unit, and in versions."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from somnia.session import path_exists


def model_save(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save a fitted pipeline; refuses an existing folder unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def model_load(path: str) -> PipelineModel:
    """Load a pipeline saved by ``model_save`` from its folder alone."""
    return PipelineModel.load(path)


def model_load_stages(spark: SparkSession, *paths: str) -> PipelineModel:
    """Compose stages saved in separate folders (indexers, scaler, classifier, ...) into one pipeline.

    Each folder's metadata names the stage's class, so any saved Spark ML
    transformer or model can be given, in the order it should run.
    """
    stages = [DefaultParamsReader.loadParamsInstance(p, spark.sparkContext) for p in paths]
    return PipelineModel(stages=stages)


class ModelStore:
    """Versions of a fitted pipeline in one folder, for jobs that load it while it is replaced.

    Every version is saved to a folder of its own and only then entered in the
    list of published ones, in a single new file.  A reader finds the version
    before or the new one, never half of one, and versions in use stay in place.
    Versions are meant to be published by one job at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._loaded: tuple[int, PipelineModel] | None = None

    def latest_version(self) -> tuple[int, str | None]:
        """The newest published version and its folder; 0 and none at first."""
        if not path_exists(self.spark, f"{self.folder}/published"):
            return 0, None
        newest = self.spark.read.schema("version int, path string").parquet(f"{self.folder}/published")
        row = newest.orderBy("version", "path", ascending=False).first()
        return (row["version"], row["path"]) if row else (0, None)

    def publish(self, model: PipelineModel) -> int:
        """Save a model and make it the current one; returns its version, counted from 1."""
        version, path = self.latest_version()[0] + 1, f"{self.folder}/models/{uuid.uuid4().hex}"
        model_save(model, path)
        entry = self.spark.range(1).selectExpr(f"{version} AS version", f"'{path}' AS path")
        entry.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
        return version

    def current(self) -> tuple[int, PipelineModel]:
        """The newest version and its model, loaded when it changes."""
        version, path = self.latest_version()
        if path is None:
            raise LookupError(f"no model has been published in {self.folder}")
        if self._loaded is None or self._loaded[0] != version:
            self._loaded = (version, model_load(path))
        return self._loaded
