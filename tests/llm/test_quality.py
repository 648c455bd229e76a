import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rxcadence.llm.quality import (
    FourierFeatures,
    KernelSettings,
    QualityModel,
    classify_quality,
    isotonic_curve,
    with_statistics,
)
from rxcadence.llm.text_statistics import STATISTICS, text_statistics
from rxcadence.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    junk,
    prose,
    with_conflicting_columns,
)

SMALL_KERNEL_SETTINGS = KernelSettings(features=32)


def make_labelled_texts(count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(13)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    texts = [
        (prose if is_clean else junk)(rng.randint(20, 300), rng) for is_clean in labels
    ]
    return texts, labels


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, quality int")


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_rows_accurately_without_label_leakage(spark):
    texts, labels = make_labelled_texts(600)
    flipped_held_out_labels = [
        (i, label ^ held_out(i)) for i, label in enumerate(labels)
    ]
    rows, flipped_label_rows = (
        sorted(
            classify_quality(
                make_documents_df(spark, texts), make_labels_df(spark, label_pairs)
            ).collect()
        )
        for label_pairs in (enumerate(labels), flipped_held_out_labels)
    )
    assert [row.held_out for row in rows] == [held_out(i) for i in range(600)]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in flipped_label_rows], abs=1e-6
    )


def test_aggregated_normal_equations_yield_ridge_solution(spark):
    texts, labels = make_labelled_texts(200)
    stats_df = with_statistics(make_documents_df(spark, texts))
    model = QualityModel.fit(
        stats_df, make_labels_df(spark, enumerate(labels)), SMALL_KERNEL_SETTINGS
    )
    design_matrix = model.features(stats_df.toArrow().sort_by("doc_id")["statistics"])
    gradient = (
        design_matrix.T @ (design_matrix @ model.weights - labels)
        + SMALL_KERNEL_SETTINGS.penalty * model.weights
    )
    assert np.abs(gradient).max() < 1e-8


def test_reloaded_model_matches_fitted_model_on_unseen_texts(spark, tmp_path):
    texts, labels = make_labelled_texts(120)
    train_df, unseen_df = (
        with_statistics(make_documents_df(spark, t)) for t in (texts[:80], texts[80:])
    )
    model = QualityModel.fit(
        train_df, make_labels_df(spark, enumerate(labels)), SMALL_KERNEL_SETTINGS
    )
    model.to_table(spark).write.parquet(f"{tmp_path}/model")
    model_df = spark.read.parquet(f"{tmp_path}/model")
    scored_df = QualityModel.from_table(model_df).with_score(unseen_df)
    assert scored_df.collect() == model.with_score(unseen_df).collect()
    with pytest.raises(ValueError, match="no model"):
        QualityModel.from_table(model_df.selectExpr("array('log_words') AS statistics"))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(14).normal(size=(20, 3))
    features = FourierFeatures.draw(
        np.zeros(3), np.ones(3), KernelSettings(8000, bandwidth=2)
    )
    mapped = features(pa.array(points.tolist()))
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 8)
    assert np.abs(mapped @ mapped.T - 1 - kernel).max() < 0.05


def test_isotonic_calibration_pools_adjacent_violators():
    scores, probabilities = isotonic_curve(
        [(0, 2, 0), (1, 1, 1), (2, 3, 1), (3, 4, 4), (5, 4, 4)]
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 1.75, 4], [0, 0.5, 1])


def test_statistics_are_computed_independently_per_text():
    empty_stats, stats, _ = text_statistics(
        pa.array([b"", b"Go go GO 1234!", b"1234!"])
    )
    shares = dict(zip(STATISTICS, np.square(stats)))
    assert not empty_stats.any()
    actual = [shares[f"{name}_share"] for name in ("upper_case", "digit", "top_word")]
    assert actual == pytest.approx([3 / 14, 4 / 14, 3 / 4])
    assert (
        shares["distinct_word_share"]
        == shares["echoed_word_share"]
        == pytest.approx(1 / 2)
    )


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark):
    texts, labels = make_labelled_texts(100)
    texts += [*EDGE_CASE_TEXTS, prose(50_000, random.Random(15))]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    labels_df = make_labels_df(
        spark, [*enumerate(labels), (None, 1), (100, None), (101, 7), (999, 0)]
    )
    input_df = with_conflicting_columns(
        make_documents_df_with_ids(spark, rows), "statistics", "score", "quality"
    )
    labels_df = with_conflicting_columns(labels_df, "statistics")
    scored_rows = classify_quality(
        input_df, labels_df, settings=SMALL_KERNEL_SETTINGS
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[0] and scores[100] == scores[101]


@pytest.mark.parametrize(
    "pairs, label, score", [(0, 1, None), (5, None, 0.5), (5, 0, 0.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, pairs, label, score):
    texts = ["a", "b c"] * pairs
    labels_df = make_labels_df(spark, [(doc_id, label) for doc_id in range(10)])
    scored_df = classify_quality(
        make_documents_df(spark, texts), labels_df, settings=SMALL_KERNEL_SETTINGS
    )
    assert [row.score for row in scored_df.collect()] == [score] * len(texts)
