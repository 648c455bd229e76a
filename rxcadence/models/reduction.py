"""Standardize features and reduce them to their principal components."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import column_array_sql
from rxcadence.models.matrices import matrix_column, sum_over_matrices
from rxcadence.operators.ordering import TIE_TOLERANCE
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import create_small_df

# A standard deviation this small relative to the mean is just rounding error in a constant column.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and unit-variance scale factors. Constant features have a factor of 0."""

    features: Sequence[str]
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute means and population standard deviations in a single pass."""
        return cls.from_moments(features, *_mean_and_covariance(df, features))

    @classmethod
    def from_moments(
        cls, features: Sequence[str], means: np.ndarray, covariance: np.ndarray
    ) -> Scaling:
        stddevs = np.sqrt(covariance.diagonal().clip(min=0))
        has_variance = stddevs > _ROUNDING_TOLERANCE * np.maximum(1, np.abs(means))
        return cls(features, means, has_variance / np.where(has_variance, stddevs, 1))

    def column(self) -> Column:
        """Return the standardized features as an array column."""
        terms = zip(self.features, self.means.tolist(), self.factors.tolist())
        scaled = (
            f"(`{name}` - ({mean!r}D)) * {factor!r}D + 0D"
            for name, mean, factor in terms
        )
        return F.expr(f"array({', '.join(scaled)})")


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components in descending order of variance, each a unit-norm row of `loadings`."""

    scaling: Scaling
    loadings: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> PrincipalComponents:
        """Fit full PCA on standardized features, making each component's dominant loading positive."""
        means, covariance = _mean_and_covariance(df, features)
        scaling = Scaling.from_moments(features, means, covariance)
        variances, eigenvectors = np.linalg.eigh(
            covariance * np.outer(scaling.factors, scaling.factors)
        )
        variances = variances[::-1].clip(min=0)
        loadings = eigenvectors.T[::-1]
        magnitudes = np.abs(loadings)
        max_indices = (
            magnitudes >= magnitudes.max(axis=1, keepdims=True) - TIE_TOLERANCE
        ).argmax(axis=1)
        signs = np.sign(loadings[np.arange(len(loadings)), max_indices])
        return cls(
            scaling, loadings * signs[:, None], variances / (variances.sum() or 1)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrincipalComponents:
        """Load the components that `save` wrote to the output folder `path`."""
        row = OutputFolder(spark, path).read_table("components").first()
        scaling = Scaling(row.features, np.array(row.means), np.array(row.factors))
        loadings = np.array(row.loadings).reshape(-1, len(row.features))
        return cls(scaling, loadings, np.array(row.variance_ratios))

    def save(self, output: OutputFolder) -> None:
        arrays = (
            self.scaling.means,
            self.scaling.factors,
            self.loadings,
            self.variance_ratios,
        )
        row = (list(self.scaling.features), *(array.tolist() for array in arrays))
        schema = (
            "features array<string>, means array<double>, factors array<double>,"
            " loadings array<array<double>>, variance_ratios array<double>"
        )
        output.write_table("components", create_small_df(output.spark, [row], schema))

    @property
    def names(self) -> list[str]:
        return [f"pc{number}" for number in range(1, len(self.loadings) + 1)]

    def leading(self, n_components: int) -> PrincipalComponents:
        return PrincipalComponents(
            self.scaling,
            self.loadings[:n_components],
            self.variance_ratios[:n_components],
        )

    def explaining(self, threshold: float) -> PrincipalComponents:
        """Return the fewest components whose cumulative variance ratio exceeds `threshold`.

        The result has no components if the total variance is zero.
        """
        n_within_threshold = np.count_nonzero(
            self.variance_ratios.cumsum() <= threshold
        )
        return self.leading(n_within_threshold + 1 if self.variance_ratios.any() else 0)

    def scores(self, matrix: np.ndarray) -> np.ndarray:
        return (self.loadings * self.scaling.factors) @ (
            matrix - self.scaling.means[:, None]
        )

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `scores`, an array with one entry per component."""
        features = self.scaling.features
        scores = matrix_column(df.sparkSession, features, self.scores, "array<double>")
        return df.withColumn("scores", scores)

    def projected(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return `passthrough_cols` plus one score column per component, named as in `names`."""
        score_exprs = (
            f"scores[{index}] AS {name}" for index, name in enumerate(self.names)
        )
        return self.with_scores(df).selectExpr(*passthrough_cols, *score_exprs)

    def variance_table(self, spark: SparkSession) -> DataFrame:
        ratios = self.variance_ratios
        rows = zip(range(1, len(ratios) + 1), ratios.tolist(), ratios.cumsum().tolist())
        schema = (
            "component int, explained_variance_ratio double, cumulative_ratio double"
        )
        return create_small_df(spark, rows, schema)

    def loading_table(self, spark: SparkSession) -> DataFrame:
        rows = (
            (component, feature, weight)
            for component, weights in enumerate(self.loadings.tolist(), start=1)
            for feature, weight in zip(self.scaling.features, weights)
        )
        return create_small_df(
            spark, rows, "component int, feature string, weight double"
        )


def _mean_and_covariance(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and population covariance matrix in a single pass.

    Values are shifted by the first row before their products are summed, which avoids catastrophic
    cancellation for large values such as product numbers.
    """
    dim = len(features) + 1
    first_row = df.selectExpr(column_array_sql(features)).first()
    origin = np.array(first_row[0]) if first_row else np.zeros(len(features))

    def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
        augmented = np.vstack([np.ones(matrix.shape[1]), matrix - origin[:, None]])
        return (augmented @ augmented.T).ravel()

    sums = sum_over_matrices(df, features, compute_gram_matrix, dim * dim).reshape(
        dim, dim
    )
    moments = sums / max(sums[0, 0], 1)
    shifted_means = moments[0, 1:]
    return origin + shifted_means, moments[1:, 1:] - np.outer(
        shifted_means, shifted_means
    )
