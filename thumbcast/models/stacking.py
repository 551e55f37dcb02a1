"""A stacking ensemble of boosted trees, a random forest and a neural network.

A linear meta-model is fitted on the base models' out-of-fold predictions (Wolpert, 1992).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from thumbcast.models.base import Model
from thumbcast.models.boosting import BoostedModel, Boosting, fit_boosted
from thumbcast.models.linear import LinearModel, fit_linear
from thumbcast.models.network import (
    STOPPING_FOLDS,
    Network,
    NetworkModel,
    NetworkTrainer,
)
from thumbcast.models.partitions import run_concurrently
from thumbcast.models.trees import ForestSettings, TreeModel, fit_forest
from thumbcast.operators.preparation import Preparation
from thumbcast.operators.splits import assign_folds
from thumbcast.workspace import materialize

MEMBER_TYPES = {"boosted": BoostedModel, "forest": TreeModel, "network": NetworkModel}


@dataclass(frozen=True)
class StackedModel(Model):
    """Base models keyed by name (``members``) and the meta-model that combines their predictions (``combiner``)."""

    kind = "stacked"
    members: Mapping[str, Model]
    combiner: LinearModel

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        return self.combiner.predict(self.predict_each(df), name).drop(*self.members)

    def predict_each(self, df: DataFrame) -> DataFrame:
        """Add one prediction column per base model, named after that model."""
        return reduce(
            lambda acc, name: self.members[name].predict(acc, name), self.members, df
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        for name, model in {**self.members, "combiner": self.combiner}.items():
            model.save(spark, f"{path}/{name}")
        return {}

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        members = {
            name: model_type.load(spark, f"{path}/{name}")
            for name, model_type in MEMBER_TYPES.items()
        }
        return cls(preparation, members, LinearModel.load(spark, f"{path}/combiner"))


def fit_stack(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    key: str,
    n_folds: int,
    boosting: Boosting,
    forest: ForestSettings,
    network: Network,
) -> tuple[StackedModel, DataFrame]:
    """Fit the ensemble and return it with the training rows joined to each base model's out-of-fold predictions.

    Folds come from the ``fold`` column. Every fit learns its own imputation values and bins, and each network uses part
    of its own training rows for early stopping, so a held-out fold never leaks into the models that predict it.
    """
    if train.count() < max(n_folds, 3) or n_folds < 2:
        raise ValueError("there are too few rows to fill every fold")
    spark = train.sparkSession
    holdouts = [None, *range(n_folds)]
    splits = {
        fold: train.filter(~col("fold").eqNullSafe(fold)).drop("fold")
        for fold in holdouts
    }
    preparations = dict(
        zip(
            splits,
            run_concurrently(
                spark, lambda df: Preparation.fit(df, features), splits.values()
            ),
        )
    )

    def fit_member(spec: tuple[str, int | None]) -> Model:
        name, fold = spec
        if name == "boosted":
            return fit_boosted(
                splits[fold],
                preparations[fold],
                target,
                key,
                boosting,
                core_share=1 / len(holdouts),
            )
        if name == "forest":
            return fit_forest(splits[fold], preparations[fold], target, key, forest)
        network_train = assign_folds(
            splits[fold], key, STOPPING_FOLDS, seed=network.seed
        )
        with NetworkTrainer(network_train, features, [target], key) as trainer:
            return trainer.fit(network, [(target, 0)], core_share=1 / len(holdouts))[
                0
            ].model

    def fit_and_predict(spec: tuple[str, int | None]) -> Model | DataFrame:
        (name, fold), model = spec, fit_member(spec)
        if fold is None:
            return model
        predictions = model.predict(train.filter(col("fold") == fold))
        return materialize(
            predictions.select(key, lit(name).alias("member"), "prediction"),
            "out-of-fold",
        )

    specs = list(product(MEMBER_TYPES, holdouts))
    # Network epochs form the longest chain of jobs, so start them first and let the tree models use the idle cores.
    results = dict(
        zip(
            specs,
            run_concurrently(
                spark, fit_and_predict, specs, lambda spec: spec[0] == "network"
            ),
        )
    )
    members = {name: results.pop((name, None)) for name in MEMBER_TYPES}
    pivoted = (
        reduce(DataFrame.union, results.values())
        .groupBy(key)
        .pivot("member", list(MEMBER_TYPES))
        .max("prediction")
    )
    out_of_fold = materialize(train.join(pivoted, key), "out-of-fold")
    return (
        StackedModel(
            preparations[None],
            members,
            fit_linear(out_of_fold, list(MEMBER_TYPES), target),
        ),
        out_of_fold,
    )
