"""Versioned registry of fitted models on shared storage, including their input schemas, settings and metrics."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from riskloom.learning.logistic import LogisticModel
from riskloom.learning.scoring import Preparation, Scorer
from riskloom.learning.training import Settings
from riskloom.sources import files
from riskloom.sources.store import Versions

Metrics = Mapping[str, float]

_MODEL_TYPES = {model_class.__name__: model_class for model_class in (LogisticModel,)}


@dataclass(frozen=True)
class ModelVersion:
    """A loaded model version. ``notes`` holds user-supplied metadata, such as a threshold."""

    name: str
    version: int
    scorer: Scorer
    settings: Settings
    metrics: Metrics
    notes: Mapping[str, Any]


class ModelRegistry:
    """A directory of named models, stored as JSON and Parquet so that loading never executes stored code."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def register(
        self,
        name: str,
        scorer: Scorer,
        settings: Settings,
        metrics: Metrics | Callable[[Scorer], Metrics] | None = None,
        **notes: Any,
    ) -> int:
        """Register a new version of the named model and return its version number. Earlier versions are unchanged.

        If ``metrics`` is callable, it is evaluated on the model reloaded from storage.
        """
        model_folder = f"model-{uuid.uuid4().hex}"
        record = {
            "model_type": type(scorer.model).__name__,
            "model_folder": model_folder,
            "preparation": asdict(scorer.preparation),
            "settings": dict(settings),
            "notes": notes,
        }
        path = f"{self.folder}/{name}/{model_folder}"
        files.create_file(
            self.spark, f"{path}.json", json.dumps(scorer.model.save(path)).encode()
        )
        metric_values = (
            metrics(self._scorer(name, record)) if callable(metrics) else metrics
        )
        return self._versions(name).publish(
            {**record, "metrics": dict(metric_values or {})}
        )

    def versions(self, name: str) -> list[int]:
        """List the model's version numbers in ascending order."""
        return self._versions(name).numbers()

    def load(self, name: str, version: int | None = None) -> ModelVersion:
        """Load a model version, defaulting to the latest."""
        available_versions = self.versions(name)
        if not available_versions or version not in (None, *available_versions):
            raise LookupError(
                f"{self.folder} has no {name!r} model"
                + (f" with version {version}" if available_versions else "")
            )
        version = version or available_versions[-1]
        record = self._versions(name).read(version)
        scorer = self._scorer(name, record)
        return ModelVersion(
            name,
            version,
            scorer,
            record["settings"],
            record["metrics"],
            record["notes"],
        )

    def _scorer(self, name: str, record: Mapping[str, Any]) -> Scorer:
        path = f"{self.folder}/{name}/{record['model_folder']}"
        model_data = json.loads(files.read_bytes(self.spark, f"{path}.json"))
        return Scorer(
            Preparation(**record["preparation"]),
            _MODEL_TYPES[record["model_type"]].load(path, model_data),
        )

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.folder}/{name}")
