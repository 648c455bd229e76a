"""A quality classifier: kernel ridge regression on text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. This reduces training
to one fixed-size linear system whose terms are aggregated per partition. All labeled rows are used,
with no sampling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.llm.arrays import list_array, padded_matrix
from rxcadence.llm.text_statistics import STATISTICS, text_statistics
from rxcadence.llm.texts import size_batched_udf, utf8_bytes
from rxcadence.sources.tables import create_small_df
from rxcadence.sources.workspace import (
    materialize,
    materialize_with_total,
    scratch_scope,
)

THRESHOLD = 0.3
FOLDS = 5
SCORE_WITHOUT_LABELS = 0.5

_ROWS_PER_PRODUCT = 4096

# For calibration, ridge scores are clipped to this range and counted in bins of this width.
_RIDGE_RANGE = (-1.0, 2.0)
_RIDGE_STEP = 0.001

_MODEL_SCHEMA = (
    "statistics array<string>, mean array<double>, frequencies array<array<double>>,"
    " weights array<double>, ridge_scores array<double>, chances array<double>"
)

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters. `bandwidth` is in standard deviations of the statistics."""

    features: int = 512
    bandwidth: float = 6.0
    penalty: float = 0.1
    seed: int = 42


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    settings: KernelSettings = KernelSettings(),
) -> DataFrame:
    """Train on `labels.quality` and return `doc_id`, `held_out`, `score` and `predicted` per row.

    The score is the probability of label 1 and depends only on the full `text`; null is treated as
    empty. Identical texts get the same score, and duplicate rows are preserved. Null ids and a fifth
    of the others are held out, and their labels are never used. Labels other than 0 and 1 are
    ignored. Every score is 0.5 if no labels remain, or the class label if only one class remains.
    Other columns are not read.
    """
    stats_df = materialize(with_statistics(documents).select("doc_id", "statistics"))
    model = QualityModel.fit(stats_df, labels.filter(~is_held_out()), settings)
    scored_df = model.with_score(stats_df).select(
        "doc_id", is_held_out().alias("held_out"), "score"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out() -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % FOLDS == 0, F.lit(True))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add or replace the `statistics` column, computed from `text`."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts).astype(np.float32)
        return list_array(stats.ravel(), np.arange(len(stats) + 1) * len(STATISTICS))

    stats_udf = size_batched_udf(
        documents.sparkSession, lambda: compute_statistics, "array<float>"
    )
    return documents.withColumn("statistics", stats_udf(utf8_bytes()))


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel, plus 1."""

    mean: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> FourierFeatures:
        shape = len(mean), settings.features // 2
        directions = np.random.default_rng(settings.seed).standard_normal(shape)
        length_scales = settings.bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
        return cls(mean, directions / length_scales[:, None])

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        phases = (padded_matrix(statistics, np.float64) - self.mean) @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and an isotonic calibration from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        settings: KernelSettings = KernelSettings(),
    ) -> QualityModel:
        """Train on the output of `with_statistics`, joined to `labels.quality` on `doc_id`."""
        features = FourierFeatures.draw(*_mean_and_stddev(doc_stats), settings)
        valid_labels_df = labels.select(
            "doc_id", F.col("quality").cast("double")
        ).filter("quality IN (0, 1)")
        with scratch_scope(doc_stats.sparkSession):
            labeled_df = doc_stats.select("doc_id", "statistics").join(
                valid_labels_df, "doc_id"
            )
            train_df, n_examples = materialize_with_total(labeled_df.drop("doc_id"))
            if not n_examples:
                constant_curve = np.zeros(1), np.array([SCORE_WITHOUT_LABELS])
                return cls(features, np.zeros(features.width), *constant_curve)
            equations = _normal_equations(train_df, features)
            eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
            inverse = (
                eigenvectors
                / (eigenvalues.clip(min=0) + settings.penalty)
                @ eigenvectors.T
            )
            weights = inverse @ equations[:, -1]
            score_bins = _leave_one_out_scores(train_df, features, weights, inverse)
        return cls(features, weights, *isotonic_curve(score_bins))

    @classmethod
    def from_table(cls, table: DataFrame) -> QualityModel:
        """Load a model serialized by `to_table`, for scoring an unlabeled corpus."""
        row = table.first()
        if row is None or tuple(row.statistics) != STATISTICS:
            raise ValueError(
                "the table holds no model of the statistics that are measured here"
            )
        features = FourierFeatures(np.array(row.mean), np.array(row.frequencies))
        return cls(
            features, *map(np.array, (row.weights, row.ridge_scores, row.chances))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame that can be saved like any other table."""
        features = self.features
        params = (
            features.mean,
            features.frequencies,
            self.weights,
            self.ridge_scores,
            self.chances,
        )
        return create_small_df(
            spark, [(STATISTICS, *(param.tolist() for param in params))], _MODEL_SCHEMA
        )

    def with_score(self, doc_stats: DataFrame) -> DataFrame:
        """Add or replace the `score` column, computed from `statistics`."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            raw_scores = self.features(statistics) @ self.weights
            # Round away the floating-point noise that makes matrix products vary between batches.
            return pa.array(
                np.interp(raw_scores.round(9), self.ridge_scores, self.chances)
            )

        batch_size = _ROWS_PER_PRODUCT * len(STATISTICS)
        score_udf = size_batched_udf(
            doc_stats.sparkSession, lambda: score_batch, "double", batch_size
        )
        return doc_stats.withColumn("score", score_udf(F.col("statistics")))


def isotonic_curve(
    score_bins: Iterable[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on ascending (score, row count, positive count) bins.

    Returns each pool's mean score and positive rate. Both are strictly increasing.
    """
    pools: list[np.ndarray] = []
    for score, n_rows, n_positives in score_bins:
        pool = np.array([score * n_rows, n_rows, n_positives], np.float64)
        while pools and pools[-1][2] * pool[1] >= pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, n_rows, n_positives = np.array(pools).T
    return score_sums / n_rows, n_positives / n_rows


def _mean_and_stddev(doc_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        F.array(*(F.zeroifnull(agg_fn(c)) for c in columns))
        for agg_fn in (F.avg, F.stddev_pop)
    )
    mean, stddev = doc_stats.agg(*moments).first()
    return np.array(mean), np.array(stddev)


def _iter_design_blocks(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_PRODUCT):
            block = batch.slice(start, _ROWS_PER_PRODUCT)
            yield features(block["statistics"]), block["quality"].to_numpy()


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute the matrix [Z'Z | Z'y], merging per-partition sums with a shuffle by matrix row."""
    n_features = features.width

    def sum_partition(batches: _Batches) -> _Batches:
        sums = np.zeros((n_features, n_features + 1))
        for design, labels in _iter_design_blocks(batches, features):
            sums[:, :-1] += design.T @ design
            sums[:, -1] += design.T @ labels
        if sums.any():
            terms = list_array(
                sums.ravel(), np.arange(n_features + 1) * (n_features + 1)
            )
            yield pa.record_batch({"row": np.arange(n_features), "terms": terms})

    def sum_row(key: tuple[pa.Scalar, ...], batches: _Batches) -> _Batches:
        terms = sum(
            padded_matrix(batch["terms"], np.float64).sum(axis=0) for batch in batches
        )
        yield pa.record_batch({"row": [key[0].as_py()], "terms": [terms]})

    schema = "row long, terms array<double>"
    matrix_df = (
        examples.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
    )
    return padded_matrix(matrix_df.toArrow().sort_by("row")["terms"], np.float64)


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return leave-one-out scores as ascending (score, row count, positive count) bins.

    Ridge regression gives these scores in closed form, so calibration needs no holdout set.
    """

    def score_partition(batches: _Batches) -> _Batches:
        for design, labels in _iter_design_blocks(batches, features):
            leverage = np.einsum("ij,ij->i", design @ inverse, design)
            loo_scores = (design @ weights - leverage * labels) / (1 - leverage)
            bin_ids = np.rint(np.clip(loo_scores, *_RIDGE_RANGE) / _RIDGE_STEP).astype(
                np.int64
            )
            yield pa.record_batch({"step": bin_ids, "quality": labels})

    scored_df = examples.mapInArrow(score_partition, "step long, quality double")
    counts = scored_df.groupBy("step").agg(F.count("*"), F.sum("quality")).collect()
    return sorted(
        (bin_id * _RIDGE_STEP, n_rows, n_positives)
        for bin_id, n_rows, n_positives in counts
    )
