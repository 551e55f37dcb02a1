"""Principal component analysis (PCA) of standardised features."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from thumbcast.frames import create_local_df
from thumbcast.operators.moments import Moments, compute_moments
from thumbcast.operators.preparation import Preparation

VARIANCE_LEVELS = (75, 90, 95)


@dataclass(frozen=True)
class Components:
    """Principal components by descending variance. ``loadings`` has a row per component and a column per feature."""

    preparation: Preparation
    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def from_moments(cls, preparation: Preparation, moments: Moments) -> "Components":
        """Eigendecompose the correlation matrix, making each component's largest-magnitude loading positive."""
        variances, eigenvectors = np.linalg.eigh(moments.correlation)
        loadings = eigenvectors.T[::-1]
        dominant_loadings = loadings[
            np.arange(len(loadings)), np.abs(loadings).round(10).argmax(axis=1)
        ]
        scaling = dict(
            zip(moments.names, zip(moments.mean.tolist(), moments.scale.tolist()))
        )
        return cls(
            replace(preparation, scaling=scaling),
            variances[::-1].clip(0),
            loadings * np.sign(dominant_loadings)[:, None],
        )

    def loading_records(self, n_components: int) -> list[dict]:
        """Return each feature's loadings on the first ``n_components``, sorted by descending absolute ``pc1``."""
        records = [
            {
                "feature": name,
                **{
                    f"pc{index}": float(value)
                    for index, value in enumerate(column[:n_components], start=1)
                },
            }
            for name, column in zip(self.preparation.input_names, self.loadings.T)
        ]
        return sorted(records, key=lambda record: -abs(record["pc1"]))


def fit_components(
    df: DataFrame, features: Sequence[str], fill: str | float = "median"
) -> Components:
    """Impute missing values, standardise the features and fit PCA."""
    preparation = Preparation.fit(df, features, fill=fill)
    return Components.from_moments(preparation, compute_moments(df, preparation.inputs))


def pca_variance(
    spark: SparkSession, components: Components, levels: Sequence[int] = VARIANCE_LEVELS
) -> DataFrame:
    """Return explained and cumulative variance ratios, and the component count needed for each percentage in ``levels``."""
    total_variance = components.variances.sum()
    rows = [{"component": index} for index in range(1, len(components.variances) + 1)]
    if total_variance > 0:
        explained = components.variances / total_variance
        cumulative = explained.cumsum().clip(max=1.0)
        components_needed = {
            f"needed_{level}": int(np.argmax(cumulative >= level / 100 - 1e-12)) + 1
            for level in levels
        }
        for row, ratio, cumulative_ratio in zip(
            rows, explained.tolist(), cumulative.tolist()
        ):
            row.update(
                explained=ratio, cumulative=cumulative_ratio, **components_needed
            )
    schema = "component INT, explained DOUBLE, cumulative DOUBLE" + "".join(
        f", needed_{level} INT" for level in levels
    )
    return create_local_df(spark, rows, schema)


def pca_project(
    df: DataFrame, components: Components, n_components: int = 2
) -> DataFrame:
    """Project each row onto the first ``n_components``, adding columns ``pc1``, ``pc2`` and so on."""
    inputs = components.preparation.inputs.values()
    return df.withColumns(
        {
            f"pc{index}": sum(value * weight for value, weight in zip(inputs, loadings))
            for index, loadings in enumerate(
                components.loadings[:n_components].tolist(), start=1
            )
        }
    )
