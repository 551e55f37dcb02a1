"""A boosted classifier that target-encodes a high-cardinality categorical feature with per-level class rates."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thumbcast.models.base import Model
from thumbcast.models.boosting import BoostedModel, Boosting, fit_boosted
from thumbcast.operators.class_rates import ClassRates
from thumbcast.operators.preparation import Preparation
from thumbcast.workspace import checkpoint


@dataclass(frozen=True)
class TreeClassifier(Model):
    """Predicts the most likely class from numeric features and the class ``rates`` of one categorical feature."""

    kind = "classifier"
    rates: ClassRates
    trees: BoostedModel

    @property
    def features(self) -> list[str]:
        return [
            *(
                name
                for name in self.preparation.features
                if name not in self.rates.names
            ),
            self.rates.column,
        ]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return self.trees.predict(self.rates.encode(df), name).drop(*self.rates.names)

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain."""
        gains = dict.fromkeys(self.features, 0.0)
        for name, (gain, _) in self.trees.gains().items():
            gains[self.rates.column if name in self.rates.names else name] += gain
        total_gain = sum(gains.values()) or 1.0
        return {name: gain / total_gain for name, gain in gains.items()}

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.rates.counts.write.parquet(f"{path}/class-counts")
        self.trees.save(spark, f"{path}/trees")
        return {
            "category": self.rates.column,
            "class_shares": list(self.rates.overall.items()),
        }

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        counts_df = spark.read.parquet(f"{path}/class-counts")
        rates = ClassRates(
            parameters["category"], dict(parameters["class_shares"]), counts_df
        )
        return cls(preparation, rates, BoostedModel.load(spark, f"{path}/trees"))


def with_class_rates(
    train_df: DataFrame, numeric_prep: Preparation, category: str, label: str, key: str
) -> tuple[DataFrame, Preparation, ClassRates]:
    """Add out-of-fold class rates and return the encoded DataFrame, the extended preparation and the fitted rates."""
    rates = ClassRates.fit(train_df, category, label, key)
    preparation = replace(
        numeric_prep,
        fills=numeric_prep.fills | dict(zip(rates.names, rates.overall.values())),
    )
    return checkpoint(rates.encode_out_of_fold(train_df, key)), preparation, rates


def fit_classifier(
    train_df: DataFrame,
    features: Sequence[str],
    category: str,
    label: str,
    key: str,
    settings: Boosting = Boosting(),
) -> TreeClassifier:
    """Fit a single softmax booster for all classes of the integer ``label``.

    Missing numeric values are imputed with the training medians.
    """
    encoded_df, preparation, rates = with_class_rates(
        train_df, Preparation.fit(train_df, features), category, label, key
    )
    trees = fit_boosted(
        encoded_df, preparation, label, key, replace(settings, loss="softmax")
    )
    return TreeClassifier(preparation, rates, trees)
