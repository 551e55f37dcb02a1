"""Imputation, scaling and categorical encoding that are fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, get, isnull, lit, stddev_pop, when
from pyspark.sql.types import StringType

from thumbcast.columns import require_columns
from thumbcast.frames import collect_small
from thumbcast.functions.core import count_below, evaluate_once, nested_literal
from thumbcast.functions.numbers import finite_or_null, finite_or
from thumbcast.functions.statistics import has_variation
from thumbcast.operators.quantiles import column_medians
from thumbcast.operators.stacking import COLUMN_INDEX, stack_columns

FillValues = dict[str, float]
Scaling = dict[str, tuple[float, float]]


def fit_fill_values(
    train_df: DataFrame, columns: Sequence[str], strategy: str | float = "median"
) -> FillValues:
    """Compute each column's imputation value, falling back to 0 if it has no finite training values.

    ``strategy`` is ``median``, ``mean``, a constant, or ``mixed`` (0 for log columns and the median for the rest).
    """
    if not isinstance(strategy, str):
        return dict.fromkeys(columns, float(strategy))
    if strategy == "mean":
        means_df = (
            stack_columns(train_df, columns).dropna().groupBy(COLUMN_INDEX).avg("value")
        )
        fill_values = {columns[index]: mean for index, mean in means_df.collect()}
    elif strategy in ("median", "mixed"):
        median_cols = [
            name for name in columns if strategy == "median" or "log" not in name
        ]
        fill_values = column_medians(train_df, median_cols) if median_cols else {}
    else:
        raise ValueError(
            f"unknown fill {strategy!r}; choose median, mean, mixed or a number"
        )
    return {name: fill_values.get(name, 0.0) for name in columns}


def impute(
    df: DataFrame, fill_values: FillValues, count_as: str | None = None
) -> DataFrame:
    """Impute null, NaN and infinite values, optionally adding the number imputed per row as column ``count_as``."""
    imputed_cols = {name: finite_or(name, fill) for name, fill in fill_values.items()}
    count_cols = (
        {
            count_as: sum(
                finite_or_null(name).isNull().cast("int") for name in fill_values
            )
        }
        if count_as
        else {}
    )
    return df.withColumns(imputed_cols | count_cols)


def fit_scaling(train_df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute the mean and population standard deviation (1 if constant) of each column that has finite values."""
    grouped = stack_columns(train_df, columns).dropna().groupBy(COLUMN_INDEX)
    stats = grouped.agg(
        has_variation("value"), avg("value"), stddev_pop("value"), F.min("value")
    ).collect()
    return {
        columns[index]: (mean, std or 1.0) if has_variance else (min_value, 1.0)
        for index, has_variance, mean, std, min_value in sorted(stats)
    }


def standardize(df: DataFrame, columns: Sequence[str], scaling: Scaling) -> DataFrame:
    """Centre and scale columns. Missing values and columns not in ``scaling`` become null."""

    def scale_column(name: str) -> Column:
        return (
            (finite_or_null(name) - scaling[name][0]) / scaling[name][1]
            if name in scaling
            else lit(None).cast("double")
        )

    return df.withColumns({name: scale_column(name) for name in columns})


def scaling_records(scaling: Scaling) -> list[dict]:
    """Convert the scaling parameters to one record per feature."""
    return [
        {"feature": name, "mean": mean, "scale": scale}
        for name, (mean, scale) in scaling.items()
    ]


def collect_levels(train_df: DataFrame, column: str) -> list:
    """Collect the column's distinct values in ascending order, nulls last.

    Raises an error if there are too many to store in a model; use ``class_rates`` or ``one_hot`` for high cardinality.
    """
    rows = collect_small(train_df.select(column).distinct(), f"levels of {column}")
    return sorted(
        (row[column] for row in rows), key=lambda level: (level is None, level)
    )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing that converts DataFrame columns to model inputs.

    Columns in ``fills`` are imputed numeric inputs, standardised if they are also in ``scaling``. Columns in
    ``indicators`` are one-hot encoded. Columns in ``categories`` are index encoded, for tree models to split as
    unordered categories. All levels not seen in training share one encoding.
    """

    fills: FillValues
    scaling: Scaling = field(default_factory=dict)
    indicators: Mapping[str, list] = field(default_factory=dict)
    categories: Mapping[str, list] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        *,
        fill: str | float = "median",
        indicators: Sequence[str] = (),
        categories: Sequence[str] = (),
    ) -> "Preparation":
        """Fit imputation values and category levels on the training data. String features are one-hot encoded."""
        require_columns(
            train_df.columns,
            [*features, *indicators, *categories],
            "the training table",
        )
        string_cols = [
            name
            for name in features
            if isinstance(train_df.schema[name].dataType, StringType)
        ]
        return cls(
            fit_fill_values(
                train_df, [name for name in features if name not in string_cols], fill
            ),
            indicators={
                name: collect_levels(train_df, name)
                for name in (*indicators, *string_cols)
            },
            categories={name: collect_levels(train_df, name) for name in categories},
        )

    def standardized_on(self, train_df: DataFrame) -> "Preparation":
        """Return a copy with numeric scaling fitted on the imputed training data."""
        return replace(
            self, scaling=fit_scaling(impute(train_df, self.fills), list(self.fills))
        )

    @property
    def features(self) -> list[str]:
        """The names of the source columns."""
        return list(dict.fromkeys([*self.fills, *self.indicators, *self.categories]))

    @property
    def input_names(self) -> list[str]:
        """The names of the model inputs, in order."""
        column_levels = (
            (name, level)
            for name, levels in self.indicators.items()
            for level in levels
        )
        indicator_names = [
            f"{name}={'missing' if level is None else level}"
            for name, level in column_levels
        ]
        return [*self.fills, *indicator_names, *self.categories]

    @cached_property
    def inputs(self) -> dict[str, Column]:
        """The model input expressions, keyed by name. Each always evaluates to a finite double."""
        columns = []
        for name, fill in self.fills.items():
            value = finite_or(name, fill)
            columns.append(
                (value - self.scaling[name][0]) / self.scaling[name][1]
                if name in self.scaling
                else value
            )
        for name, levels in self.indicators.items():
            column = (
                col(name).cast("string")
                if any(isinstance(level, str) for level in levels)
                else col(name)
            )
            columns += [column.eqNullSafe(level).cast("double") for level in levels]
        columns += [
            level_index(name, levels).cast("double")
            for name, levels in self.categories.items()
        ]
        return dict(zip(self.input_names, columns, strict=True))


def level_index(name: str, levels: Sequence) -> Column:
    """Return the index of the column's value in ``levels``, or ``len(levels)`` if it is not found.

    ``levels`` must be sorted ascending, nulls last. Binary search keeps the per-row cost low for thousands of levels.
    """
    known_levels = [
        int(level) if isinstance(level, bool) else level
        for level in levels
        if level is not None
    ]
    dtype = (
        {int: "long", float: "double"}.get(type(known_levels[0]), "string")
        if known_levels
        else "string"
    )
    known_levels = list(map(str, known_levels)) if dtype == "string" else known_levels
    value = col(name).try_cast(dtype)
    levels_array = nested_literal(known_levels, f"array<{dtype}>")

    def resolve_index(index: Column) -> Column:
        return when(get(levels_array, index) == value, index).otherwise(len(levels))

    return when(isnull(name), len(known_levels)).otherwise(
        evaluate_once(count_below(known_levels, value, dtype), resolve_index)
    )
