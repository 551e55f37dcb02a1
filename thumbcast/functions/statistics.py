"""Aggregate expressions. Undefined statistics return null instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    lit,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from thumbcast.functions.core import ColumnOrName, as_column


def percent(part: Column, total: Column | int) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return try_divide(100.0 * part, lit(total))


def has_variation(col: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(col) < F.max(col)


def skewness(col: ColumnOrName) -> Column:
    """Compute the population skewness."""
    return when(has_variation(col), F.skewness(col))


def kurtosis(col: ColumnOrName) -> Column:
    """Compute the population excess kurtosis."""
    return when(has_variation(col), F.kurtosis(col))


def corrected_skewness(col: ColumnOrName) -> Column:
    """Compute the bias-corrected sample skewness. Requires at least three values."""
    n = count(col).cast("double")
    return when(n > 2, skewness(col) * try_divide(sqrt(n * (n - 1)), n - 2))


def corrected_kurtosis(col: ColumnOrName) -> Column:
    """Compute the bias-corrected sample excess kurtosis. Requires at least four values."""
    n = count(col).cast("double")
    return when(
        n > 3, try_divide(((n + 1) * kurtosis(col) + 6) * (n - 1), (n - 2) * (n - 3))
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute Pearson's r over rows where both values are non-null. The built-in ``corr`` fails on constant columns."""
    both_non_null = as_column(x).isNotNull() & as_column(y).isNotNull()
    x = when(both_non_null, as_column(x))
    y = when(both_non_null, as_column(y))
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variation(x) & has_variation(y),
        when(F.abs(r) > 1 - 1e-14, signum(r)).otherwise(r),
    )


def mean_squared_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean squared error (MSE)."""
    error = as_column(actual) - as_column(predicted)
    return avg(error * error)


def mean_absolute_error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the mean absolute error (MAE)."""
    return avg(F.abs(as_column(actual) - as_column(predicted)))


def r_squared(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    """Compute the coefficient of determination, which is negative if predicting the mean would do better."""
    return when(
        has_variation(actual),
        1 - try_divide(mean_squared_error(actual, predicted), var_pop(actual)),
    )


def fit_metrics(
    actual: ColumnOrName, predicted: ColumnOrName, suffix: str = ""
) -> list[Column]:
    """Return the ``mse``, ``rmse``, ``mae`` and ``r2`` aggregates, with ``suffix`` appended to each name."""
    mse = mean_squared_error(actual, predicted)
    return [
        mse.alias(f"mse{suffix}"),
        sqrt(mse).alias(f"rmse{suffix}"),
        mean_absolute_error(actual, predicted).alias(f"mae{suffix}"),
        r_squared(actual, predicted).alias(f"r2{suffix}"),
    ]
