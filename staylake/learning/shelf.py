"""File-based model registry. All versions are retained, so retraining never affects readers."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from staylake.sources.folders import CommitLog


class ModelRegistry:
    """Versioned storage for one model. A version is committed only after it is fully saved."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._versions = CommitLog(spark, f"{folder}/versions")

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save the model as the latest version and return it."""
        name = uuid.uuid4().hex
        model.save(f"{self._folder}/{name}")
        self._versions.write(self._versions.last_number() + 1, {"name": name})
        return model

    def load(self, version: int | None = None) -> PipelineModel:
        """Load the given model version, defaulting to the latest."""
        if not (resolved_version := version or self._versions.last_number()):
            raise FileNotFoundError(f"No model has been saved at {self._folder}.")
        return PipelineModel.load(
            f"{self._folder}/{self._versions.read(resolved_version)['name']}"
        )
