"""Multiclass target encoding for high-cardinality categorical columns, such as the channel."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from thumbcast.frames import collect_small
from thumbcast.operators.skew import skew_join
from thumbcast.workspace import materialize

MAX_CLASSES = 100
ENCODING_FOLDS = 10

# Pseudo-count used to smooth each level's class rates toward the class priors.
SMOOTHING_ROWS = 2


@dataclass(frozen=True)
class ClassRates:
    """Target encoder that holds the class priors and a DataFrame of class counts by level and fold."""

    column: str
    overall: dict[int, float]
    counts: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, column: str, label: str, key: str) -> "ClassRates":
        """Count classes by level and fold, treating null as a level. Folds are assigned by hashing the unique ``key``."""
        class_counts = collect_small(
            train.groupBy(label).count(), "classes", MAX_CLASSES
        )
        if not class_counts:
            raise ValueError("there are no training rows")
        total = sum(row["count"] for row in class_counts)
        priors = dict(
            sorted((int(row[label]), row["count"] / total) for row in class_counts)
        )
        count_exprs = [
            count_if(col(label) == class_id).alias(f"_class{class_id}")
            for class_id in priors
        ]
        counts = train.groupBy(
            _level(column).alias("level"), _assign_fold(key).alias("fold")
        ).agg(*count_exprs)
        return cls(column, priors, materialize(counts, "class-counts"))

    @property
    def names(self) -> list[str]:
        """Output column names, one per class."""
        return [f"{self.column}_rate_{class_id}" for class_id in self.overall]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the smoothed class rates for each row's level. Unseen levels fall back to the class priors."""
        totals = self.counts.groupBy(col("level").alias("_key")).agg(
            *(F.sum(name).alias(name) for name in self._counted)
        )
        return self._with_rates(df.withColumn("_key", _level(self.column)), totals)

    def encode_out_of_fold(self, train: DataFrame, key: str) -> DataFrame:
        """Encode the training rows, excluding each row's own fold to prevent target leakage."""
        level_window = Window.partitionBy("level")
        oof_counts = self.counts.select(
            concat_ws(":", "fold", "level").alias("_key"),
            *(
                (F.sum(name).over(level_window) - col(name)).alias(name)
                for name in self._counted
            ),
        )
        return self._with_rates(
            train.withColumn(
                "_key", concat_ws(":", _assign_fold(key), _level(self.column))
            ),
            oof_counts,
        )

    @property
    def _counted(self) -> list[str]:
        return [f"_class{class_id}" for class_id in self.overall]

    def _with_rates(self, keyed: DataFrame, counts: DataFrame) -> DataFrame:
        class_counts = [coalesce(name, lit(0)) for name in self._counted]
        rates = {
            name: (count + SMOOTHING_ROWS * prior)
            / (sum(class_counts) + SMOOTHING_ROWS)
            for name, count, prior in zip(
                self.names, class_counts, self.overall.values()
            )
        }
        return (
            skew_join(keyed, counts, "_key", "left")
            .withColumns(rates)
            .drop("_key", *self._counted)
        )


def _level(column: str) -> Column:
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def _assign_fold(key: str) -> Column:
    return pmod(xxhash64(key), lit(ENCODING_FOLDS))
