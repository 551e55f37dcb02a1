"""Linear model on TF-IDF text features, a one-hot encoded category and numeric features.

The vocabulary and category levels grow with the training data, so their weights are stored as DataFrames and joined
at prediction time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from thumbcast.models.base import Model
from thumbcast.models.linear import LinearModel
from thumbcast.models.sparse_ridge import INTERCEPT, fit_sparse_ridge
from thumbcast.operators.moments import compute_moments
from thumbcast.operators.preparation import Preparation
from thumbcast.operators.skew import look_up
from thumbcast.workspace import checkpoint, materialize


@dataclass(frozen=True)
class WordModel(Model):
    """A ``numeric`` linear model plus two weight tables: ``words`` (word, idf, weight) and ``levels`` (level, weight)."""

    kind = "words"
    numeric: LinearModel
    texts: Sequence[str]
    words: DataFrame
    category: str
    levels: DataFrame

    @property
    def features(self) -> list[str]:
        return [*self.preparation.features, *self.texts, self.category]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add the prediction column. Words and category levels not seen in training are ignored."""
        indexed = checkpoint(
            df.withColumns(
                {"_row": monotonically_increasing_id(), "_level": _level(self.category)}
            )
        )
        tfidf_by_row = _normalised_tfidf(
            _count_words(indexed, "_row", self.texts), self.words
        ).groupBy(col("row").alias("_row"))
        text_scores = tfidf_by_row.agg(
            F.sum(col("value") * col("weight")).alias("_words")
        )
        joined = look_up(indexed, self.levels.toDF("_level", "_weight"), "_level").join(
            text_scores, "_row", "left"
        )
        prediction = (
            self.numeric.expression() + zeroifnull("_weight") + zeroifnull("_words")
        )
        return joined.withColumn(name, prediction).drop(
            "_row", "_level", "_weight", "_words"
        )

    def _save_parameters(self, spark: SparkSession, path: str) -> dict[str, Any]:
        self.numeric.save(spark, f"{path}/numeric")
        self.words.write.parquet(f"{path}/words")
        self.levels.write.parquet(f"{path}/levels")
        return {"texts": list(self.texts), "category": self.category}

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        path: str,
        preparation: Preparation,
        parameters: dict[str, Any],
    ) -> Model:
        tables = {
            name: spark.read.parquet(f"{path}/{name}") for name in ("words", "levels")
        }
        return cls(
            preparation,
            LinearModel.load(spark, f"{path}/numeric"),
            **tables,
            **parameters,
        )


def fit_word_model(
    train: DataFrame,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    category_col: str,
    target: str,
    key: str,
    alpha: float,
) -> WordModel:
    """Fit a ridge regression on mean-imputed numeric columns, a one-hot encoded category and L2-normalised TF-IDF.

    Features are not standardised. Words are lowercased sequences of letters, with no frequency or length limit. Null
    is its own category level. ``train`` must have a unique integer ``key`` and a finite ``target``.
    """
    preparation = Preparation.fit(train, numeric_cols, fill="mean")
    moments = compute_moments(train, preparation.inputs)
    if not moments.n:
        raise ValueError("there are no training rows")
    counts = materialize(
        _count_words(train, key, text_cols, col(target).alias("target")), "word-counts"
    )
    words = materialize(
        counts.groupBy("word").agg((1 + log(moments.n / count("*"))).alias("idf")),
        "words",
    )

    # Centre the numeric features and rotate them onto their principal axes: faster convergence, same ridge penalty.
    axes = np.linalg.eigh(moments.covariance).eigenvectors

    def build_centred_model(weights: np.ndarray, intercept: float = 0.0) -> LinearModel:
        adjusted_intercept = intercept - float(weights @ moments.mean)
        return LinearModel(
            preparation, dict(zip(moments.names, weights.tolist())), adjusted_intercept
        )

    non_text_features = [
        (lit(INTERCEPT), lit(1.0)),
        (_hash_feature("level", _level(category_col)), lit(1.0)),
    ]
    non_text_features += [
        (lit(index), build_centred_model(axis).expression())
        for index, axis in enumerate(axes.T, start=INTERCEPT + 1)
    ]
    pairs = array(
        *(
            struct(feature.cast("long").alias("feature"), value.alias("value"))
            for feature, value in non_text_features
        )
    )
    text_features = _normalised_tfidf(counts, words).select(
        "row", "target", _hash_feature("word", col("word")), "value"
    )
    weights = fit_sparse_ridge(
        text_features.union(train.select(key, target, inline(pairs))), alpha
    )

    numeric_weights = weights.filter(
        col("feature").between(INTERCEPT, INTERCEPT + len(axes))
    ).collect()
    intercept, *axis_weights = (weight for _, weight in sorted(numeric_weights))
    levels = train.select(_level(category_col).alias("level")).distinct()
    words, levels = (
        table.select("*", _hash_feature(name, col(name)))
        .join(weights, "feature")
        .drop("feature")
        for name, table in (("word", words), ("level", levels))
    )
    return WordModel(
        preparation,
        build_centred_model(axes @ axis_weights, intercept),
        text_cols,
        words,
        category_col,
        levels,
    )


def _count_words(
    df: DataFrame, key: str, text_cols: Sequence[str], *extra_cols: Column
) -> DataFrame:
    tokens = explode(regexp_extract_all(concat_ws(" ", *text_cols), lit(r"\p{L}+"), 0))
    words = df.select(
        col(key).alias("row"), *extra_cols, tokens.alias("word")
    ).withColumn("word", lower("word"))
    return words.groupBy(words.columns).count()


def _normalised_tfidf(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    tfidf = col("count") * col("idf")
    matched = look_up(counts, vocabulary, "word").filter(isnotnull("idf"))
    return matched.withColumn(
        "value", tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("row")))
    )


def _level(category_col: str) -> Column:
    return coalesce(concat(lit("="), col(category_col).cast("string")), lit("missing"))


def _hash_feature(kind: str, name: Column) -> Column:
    return xxhash64(lit(kind), name).alias("feature")
