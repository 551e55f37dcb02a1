"""Base class for fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession

from thumbcast import files
from thumbcast.operators.preparation import Preparation

DESCRIPTION_FILE = "model.json"


@dataclass(frozen=True)
class Model(ABC):
    """A predictor together with the fills, scaling and levels it was trained with."""

    kind: ClassVar[str]
    preparation: Preparation

    @property
    def features(self) -> list[str]:
        """The names of the model's input columns."""
        return self.preparation.features

    @abstractmethod
    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column. Each row's prediction is independent of the other rows."""

    def save(
        self, spark: SparkSession, path: str, metrics: Mapping[str, Any] | None = None
    ) -> None:
        """Save the model to a new directory. Metadata is written last, so a partially saved model cannot be loaded."""
        metadata = {
            "kind": self.kind,
            "features": self.features,
            "preparation": asdict(self.preparation),
            "parameters": self._save_parameters(spark, path),
            "metrics": dict(metrics or {}),
        }
        files.write_json(spark, f"{path}/{DESCRIPTION_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load a model of this kind written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/{DESCRIPTION_FILE}")
        return cls.restore(
            spark, path, Preparation(**metadata["preparation"]), metadata["parameters"]
        )

    @abstractmethod
    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write any large parameters under ``path`` and return the rest."""

    @classmethod
    @abstractmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> "Model":
        """Rebuild a model from the output of :meth:`save`."""
