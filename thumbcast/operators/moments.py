"""Single-pass computation of means and covariances across many columns.

These are sufficient statistics for least squares, ridge sweeps, PCA and variance inflation factors, and their size
depends only on the number of columns. Tasks keep mergeable running means and centred co-moments (Chan, Golub and
LeVeque, 1979), which avoids precision loss from large offsets without shifting by a reference row.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, expr, inline, lit, posexplode_outer

from thumbcast.frames import collect_small
from thumbcast.functions.core import nested_literal
from thumbcast.functions.numbers import finite_sql

# Eigenvalues below this fraction of the largest are floating-point noise from linearly dependent columns.
RANK_TOLERANCE = 1e-12

# With more columns per block, the generated code for their co-moments becomes too large to compile.
_COLUMNS_PER_BLOCK = 5


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariances of named columns. A constant column has covariances of 0."""

    names: list[str]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The population standard deviations, with 1 for constant columns."""
        stddev = np.sqrt(np.diag(self.covariance))
        return np.where(stddev > 0, stddev, 1.0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, computed as the covariances of the standardised columns."""
        return self.covariance / np.outer(self.scale, self.scale)

    def correlations_with(self, name: str) -> dict[str, float | None]:
        """Return the correlation of ``name`` with each other column, or None where either is constant."""
        index = self.names.index(name)
        correlation = self.correlation
        defined_mask = (np.diag(correlation) > 0) & (correlation[index, index] > 0)
        pairs = zip(self.names, correlation[index], defined_mask)
        return {
            other: float(r) if is_defined else None
            for other, r, is_defined in pairs
            if other != name
        }

    def select(self, names: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns."""
        indices = [self.names.index(name) for name in names]
        return Moments(
            list(names),
            self.n,
            self.mean[indices],
            self.covariance[np.ix_(indices, indices)],
        )

    def transformed(self, matrix: np.ndarray) -> "Moments":
        """Return the moments after multiplying every row by a square matrix."""
        return Moments(
            self.names, self.n, matrix @ self.mean, matrix @ self.covariance @ matrix.T
        )

    def merge(self, other: "Moments") -> "Moments":
        """Return the moments of the two datasets combined."""
        weight = other.n / (self.n + other.n)
        delta = other.mean - self.mean
        covariance = (1 - weight) * (
            self.covariance + weight * np.outer(delta, delta)
        ) + weight * other.covariance
        return Moments(
            self.names, self.n + other.n, self.mean + weight * delta, covariance
        )


def compute_moments(df: DataFrame, columns: Mapping[str, Column]) -> Moments:
    """Compute the moments of named expressions, which must be finite doubles on every row."""
    empty_moments = Moments(
        list(columns), 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    )
    return grouped_moments(df, columns, lit(0)).get(0, empty_moments)


def grouped_moments(
    df: DataFrame, columns: Mapping[str, Column], group: Column
) -> dict[Any, Moments]:
    """Compute moments as in :func:`compute_moments` for each value of the low-cardinality ``group`` column."""
    arrays = df.select(group.alias("group"), array(*columns.values()).alias("row"))
    # One group per matrix row keeps the generated code linear in the number of columns.
    column_stats = arrays.select(
        "*", posexplode_outer("row").alias("place", "value")
    ).groupBy("group", "place")
    agg_exprs = count("*"), avg("value"), F.min("value"), F.max("value")
    column_stats = column_stats.agg(
        *agg_exprs, _array_per_column("covar_pop(value, row[{0}])", len(columns))
    )
    stats_by_group = defaultdict(dict)
    for row in collect_small(
        column_stats.toDF("group", "place", "n", "mean", "min", "max", "with"),
        "groups and columns",
    ):
        stats_by_group[row["group"]][row["place"]] = row

    def build_moments(column_stats: dict[int, dict]) -> Moments:
        mean, minimum, maximum, covariance = (
            np.array([column_stats[index][name] for index in sorted(column_stats)])
            for name in ("mean", "min", "max", "with")
        )
        non_constant = minimum < maximum
        covariance = (
            (covariance + covariance.T) / 2 * np.outer(non_constant, non_constant)
        )
        return Moments(
            list(columns),
            column_stats[0]["n"],
            np.where(non_constant, mean, minimum),
            covariance,
        )

    return {
        name: build_moments(column_stats)
        for name, column_stats in stats_by_group.items()
    }


def pairwise_correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], tuple[int, float | None]]:
    """Return the row count and Pearson's r for every ordered pair of columns, using rows where both are finite.

    Each pair is centred on its pairwise-complete rows. r is None if either column is constant (min equals max) there.
    """
    columns, num_cols = list(dict.fromkeys(columns)), len(set(columns))
    stats = np.zeros((3, num_cols, num_cols + _COLUMNS_PER_BLOCK))
    arrays = df.selectExpr(f"array({', '.join(map(finite_sql, columns))}) AS row")
    for index, block_start, *block_stats in masked_moments(arrays, num_cols).collect():
        stats[:, index, block_start : block_start + _COLUMNS_PER_BLOCK] = np.array(
            block_stats, float
        )
    n, stddevs, covariances = stats[..., :num_cols]
    with np.errstate(all="ignore"):
        r = (covariances + covariances.T) / 2 / (stddevs * stddevs.T)
    r = np.where(np.abs(r) > 1 - 1e-14, np.sign(r), r)
    np.fill_diagonal(r, np.sign(np.diag(r)))
    return {
        (columns[a], columns[b]): (
            int(n[a, b]),
            None if np.isnan(r[a, b]) else float(r[a, b]),
        )
        for a, b in product(range(num_cols), repeat=2)
    }


def masked_moments(arrays: DataFrame, num_cols: int) -> DataFrame:
    """Compute pairwise-complete statistics for each column index ``place`` and column block starting at ``first``.

    Each column in the block gets a count, a standard deviation (null if constant) and a covariance with ``place``.
    """
    blocks = [
        {"place": index, "first": block_start}
        for index in range(num_cols)
        for block_start in range(0, num_cols, _COLUMNS_PER_BLOCK)
    ]
    exploded = arrays.select(
        "row", inline(nested_literal(blocks, "array<struct<place: int, first: int>>"))
    )
    other = "get(row, first + {0})"
    stddev = f"if(min({other}) < max({other}), stddev_pop({other}), NULL)"
    agg_exprs = (
        _array_per_column(template, _COLUMNS_PER_BLOCK)
        for template in (f"count({other})", stddev, f"covar_pop(row[place], {other})")
    )
    return (
        exploded.filter("row[place] IS NOT NULL")
        .groupBy("place", "first")
        .agg(*agg_exprs)
    )


def _array_per_column(template: str, num_cols: int) -> Column:
    return expr(f"array({', '.join(map(template.format, range(num_cols)))})")


def solve_min_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve the normal equations, choosing the minimum-norm solution if the columns are linearly dependent."""
    solution = np.linalg.pinv(gram, RANK_TOLERANCE, hermitian=True) @ rhs
    return np.where(np.diag(gram) > 0, solution, 0.0)
