"""Model loading and batch scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expm1

from thumbcast import files
from thumbcast.models.base import DESCRIPTION_FILE, Model
from thumbcast.models.boosting import BoostedModel
from thumbcast.models.classifier import TreeClassifier
from thumbcast.models.linear import LinearModel
from thumbcast.models.network import NetworkModel
from thumbcast.models.stacking import StackedModel
from thumbcast.models.trees import TreeModel
from thumbcast.models.words import WordModel
from thumbcast.operators.cleaning import align_features

_MODEL_TYPES = {
    model_type.kind: model_type
    for model_type in (
        LinearModel,
        WordModel,
        TreeModel,
        BoostedModel,
        TreeClassifier,
        NetworkModel,
        StackedModel,
    )
}


def read_model_metadata(spark: SparkSession, path: str) -> dict:
    """Read a saved model's kind, features, preparation, parameters and metrics."""
    try:
        metadata = files.read_json(spark, f"{path}/{DESCRIPTION_FILE}")
    except (FileNotFoundError, ValueError) as error:
        raise ValueError(
            f"cannot load a model from {path}: it has no readable {DESCRIPTION_FILE}"
        ) from error
    if metadata.get("kind") not in _MODEL_TYPES:
        raise ValueError(
            f"cannot load a model from {path}: its kind {metadata.get('kind')!r} is unknown"
        )
    return metadata


def load_model(spark: SparkSession, path: str) -> Model:
    """Load any model written by :meth:`Model.save`."""
    return _MODEL_TYPES[read_model_metadata(spark, path)["kind"]].load(spark, path)


def align_to_model(df: DataFrame, model: Model) -> DataFrame:
    """Add a zero-filled column for each model feature missing from ``df``."""
    return align_features(df, model.features, keep=df.columns)


def is_classifier(model: Model) -> bool:
    """Return whether the model predicts classes."""
    return isinstance(model, TreeClassifier) or (
        isinstance(model, BoostedModel) and bool(model.classes)
    )


def score_batch(df: DataFrame, model: Model) -> DataFrame:
    """Add a log-dislike model's ``predicted_log`` and its inverse transform, ``predicted_dislikes``."""
    if is_classifier(model):
        raise ValueError(
            "a classifier predicts approval classes, not dislikes; use evaluate_saved_classifier"
        )
    predictions = model.predict(align_to_model(df, model), "predicted_log")
    return predictions.withColumn("predicted_dislikes", expm1("predicted_log"))
