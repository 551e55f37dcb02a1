"""Exact-size train, validation and test splits that are independent of partitioning and physical row order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, when

from thumbcast.functions.core import ColumnOrName
from thumbcast.functions.numbers import (
    FractionLike,
    ceil_fraction,
    to_exact_fraction,
    floor_fraction,
    integer_divide,
)
from thumbcast.operators.ordering import (
    GROUP_ROWS,
    ORDINAL,
    shuffled_order,
    with_ordinal,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


class SplitRule:
    """Base class for rules that split ordered rows into consecutive train, validation and test ranges."""

    def ends(self, n: Column) -> tuple[Column, Column]:
        """Return the positions of the last train row and the last validation row, given ``n`` rows."""
        raise NotImplementedError

    def label(self) -> Column:
        """Return the split label for each row numbered by :func:`with_ordinal`."""
        train_end, validation_end = self.ends(col(GROUP_ROWS))
        position = col(ORDINAL)
        return (
            when(position <= train_end, TRAIN)
            .when(position <= validation_end, VALIDATION)
            .otherwise(TEST)
        )


@dataclass(frozen=True)
class NestedHoldout(SplitRule):
    """Hold out a fraction of the rows and use a fraction of that holdout for test, both rounded up."""

    held_out: FractionLike = 0.25
    test: FractionLike = 0.6

    def ends(self, n: Column) -> tuple[Column, Column]:
        holdout_size = ceil_fraction(n, self.held_out)
        return n - holdout_size, n - ceil_fraction(holdout_size, self.test)


@dataclass(frozen=True)
class SequentialHoldout(SplitRule):
    """Hold out a fraction of the rows for test, then a fraction of the remainder for validation, both rounded up."""

    test: FractionLike = 0.15
    validation: FractionLike = Fraction(10, 85)

    def ends(self, n: Column) -> tuple[Column, Column]:
        remaining = n - ceil_fraction(n, self.test)
        return remaining - ceil_fraction(remaining, self.validation), remaining


@dataclass(frozen=True)
class TrainValidationFractions(SplitRule):
    """Train and validation fractions of all rows, rounded down separately or, if ``cumulative``, as a running total."""

    train: FractionLike = 0.75
    validation: FractionLike = 0.1
    cumulative: bool = False

    def ends(self, n: Column) -> tuple[Column, Column]:
        train_end = floor_fraction(n, self.train)
        if self.cumulative:
            return train_end, floor_fraction(
                n, to_exact_fraction(self.train) + to_exact_fraction(self.validation)
            )
        return train_end, train_end + floor_fraction(n, self.validation)


SPLIT_80_20 = SequentialHoldout(test=0.2, validation=0)
SPLIT_70_10_20 = SequentialHoldout(test=0.2, validation=0.125)
SPLIT_70_15_15 = SequentialHoldout(test=0.15, validation=0.1764)


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits."""
    return df.filter(col("split").isin(*splits))


def split_chronological(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    rule: SplitRule = TrainValidationFractions(),
) -> DataFrame:
    """Add a ``split`` column that assigns the first rows by ``order_by`` to train and the last to test."""
    return with_ordinal(df, order_by).select(*df.columns, rule.label().alias("split"))


def split_random(
    df: DataFrame,
    key: str,
    rule: SplitRule = NestedHoldout(),
    seed: int = 42,
    num_folds: int | None = None,
) -> DataFrame:
    """Add a seeded random ``split`` column and, if ``num_folds`` is given, a random ``fold`` for the train rows."""
    numbered_df = with_ordinal(df, shuffled_order(key, seed)).withColumn(
        "split", rule.label()
    )
    if num_folds:
        numbered_df = numbered_df.withColumn(
            "fold", when(col("split") == TRAIN, _round_robin_fold(num_folds))
        )
    return numbered_df.drop(ORDINAL, GROUP_ROWS)


def split_stratified(
    df: DataFrame,
    key: str,
    strata: ColumnOrName,
    rule: SequentialHoldout,
    seed: int = 42,
    restratify: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Add a seeded, stratified ``split`` column in which every stratum is within one row of its proportional share.

    ``restratify`` recomputes the strata from the non-test rows before the validation set is sampled. Use it for
    data-dependent strata such as deciles.
    """
    train_test_df = _systematic_sample(df, key, strata, rule.test, seed, TEST)
    if not rule.validation:
        return train_test_df
    remaining_df = filter_splits(train_test_df, TRAIN).drop("split")
    strata = restratify(remaining_df) if restratify else strata
    train_validation_df = _systematic_sample(
        remaining_df, key, strata, rule.validation, seed + 1, VALIDATION
    )
    return train_validation_df.unionByName(filter_splits(train_test_df, TEST))


def assign_folds(
    df: DataFrame,
    key: str,
    num_folds: int = 5,
    *,
    shuffle: bool = True,
    strata: str | None = None,
    seed: int = 42
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, with the larger folds first.

    Without ``shuffle``, folds are contiguous in key order. With ``strata``, each stratum is spread evenly across folds.
    """
    order = shuffled_order(key, seed) if shuffle else [key]
    if strata:
        return with_ordinal(df, [strata, *order]).select(
            *df.columns, _round_robin_fold(num_folds).alias("fold")
        )
    return with_ordinal(df, order).select(
        *df.columns, _contiguous_fold(num_folds).alias("fold")
    )


def _systematic_sample(
    df: DataFrame,
    key: str,
    strata: ColumnOrName,
    fraction: FractionLike,
    seed: int,
    split_name: str,
) -> DataFrame:
    """Sort by stratum, shuffle within each, and assign evenly spaced rows to ``split_name`` and the rest to train."""
    numbered_df = with_ordinal(df, [strata, *shuffled_order(key, seed)])
    sample_size = ceil_fraction(col(GROUP_ROWS), fraction)
    is_sampled = (col(ORDINAL).cast("decimal(18, 0)") * sample_size) % col(
        GROUP_ROWS
    ) < sample_size
    return numbered_df.select(
        *df.columns, when(is_sampled, split_name).otherwise(TRAIN).alias("split")
    )


def _round_robin_fold(num_folds: int) -> Column:
    return ((col(ORDINAL) - 1) % num_folds).cast("int")


def _contiguous_fold(num_folds: int) -> Column:
    position = col(ORDINAL) - 1
    row_count = col(GROUP_ROWS)
    fold_size = integer_divide(row_count, num_folds)
    num_larger_folds = row_count % num_folds
    in_larger_fold = position < num_larger_folds * (fold_size + 1)
    fold = when(in_larger_fold, integer_divide(position, fold_size + 1))
    return fold.otherwise(
        integer_divide(position - num_larger_folds, greatest(fold_size, lit(1)))
    ).cast("int")
