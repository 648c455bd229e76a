import numpy as np
import pytest
from pytest import approx

from rxcadence.cli import main
from rxcadence.functions.activity import reorder_flag
from rxcadence.operators import metrics
from rxcadence.plans import evaluation
from rxcadence.sources.tables import create_small_df
from tests.building import load, read_report
from tests.comparing import pairwise_auc

SCHEMA = "model string, active_flag int, score double"


@pytest.fixture(scope="module")
def samples() -> dict:
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 3_000)
    continuous_scores = rng.normal(labels, 1)
    return {
        "smooth": (labels, continuous_scores),
        "crowded": (labels, 0.5 + continuous_scores * 1e-9),
        None: (labels, continuous_scores.round()),
        "constant": (labels, np.ones(3_000)),
        "tiny": (np.array([0, 0, 1, 1, 1]), np.array([0.1, 0.7, 0.7, 0.9, 0.2])),
        "one class": (np.ones(9, int), continuous_scores[:9]),
    }


@pytest.fixture(scope="module")
def scored(spark, samples):
    rows = (
        (name, label, score)
        for name, (labels, scores) in samples.items()
        for label, score in zip(labels.tolist(), scores.tolist())
    )
    return create_small_df(spark, rows, SCHEMA)


def test_exact_auc_matches_pairwise_auc(scored, samples, at_any_size):
    rows = metrics.compute_exact_auc(scored, ["model"], "score").collect()
    expected = {name: pairwise_auc(*sample) for name, sample in samples.items()}
    assert {row.model: row.roc_auc for row in rows} == approx(expected, abs=1e-12)


def test_approx_auc_is_within_error_bound(scored, samples):
    rows = metrics.compute_approx_auc(scored, ["model"], "score").collect()
    expected = {name: pairwise_auc(*sample) for name, sample in samples.items()}
    assert {row.model: row.approx_auc for row in rows} == approx(expected, abs=0.0012)


def test_monthly_auc_of_score_log_matches_pairwise_auc(spark, data_root):
    score_log = (
        load(data_root / "sf0.1", "baseline_scores")
        .to_pandas()
        .drop_duplicates("score_id")
    )
    score_log = score_log.dropna(subset=["probability", "days_since_last_order"])
    monthly_groups = score_log.groupby(
        ["model_name", score_log.scored_on.map(lambda date: date.replace(day=1))]
    )
    actual = evaluation.approx_roc_auc(spark, str(data_root / "sf0.1")).collect()
    assert len(actual) == monthly_groups.ngroups
    for row in actual:
        events = monthly_groups.get_group(row[:2])
        is_active = events.days_since_last_order <= 180
        assert (row.active_scores, row.other_scores) == (
            is_active.sum(),
            (~is_active).sum(),
        )
        assert row.approx_auc == approx(
            pairwise_auc(is_active, events.probability), abs=0.0012
        )


def test_class_metrics_match_hand_computed_values(spark):
    mixed_rows = [
        ("mixed", 0, 0.1),
        ("mixed", 0, 0.7),
        ("mixed", 1, 0.7),
        ("mixed", 1, 0.9),
    ]
    df = create_small_df(spark, [*mixed_rows, ("sure", 1, 1.0)], SCHEMA)
    report_df = metrics.class_metrics(df, ["model"], reorder_flag("score"))
    actual = {row[:2]: row[2:] for row in report_df.collect()}
    assert actual["mixed", "1"] == approx((2 / 3, 1, 0.8, 2, 0.75))
    assert actual["mixed", "0"] == approx((1, 0.5, 2 / 3, 2, 0.75))
    assert actual["mixed", "weighted avg"] == approx((5 / 6, 0.75, 11 / 15, 4, 0.75))
    assert actual["sure", "0"] == (0, 0, 0, 0, 1)
    assert actual["sure", "macro avg"] == (1, 1, 1, 1, 1)


def test_report_command_writes_test_report_and_class_metrics(
    spark, rough_dir, tmp_path
):
    main(["report", "--data", rough_dir, "--segment", "all", "--output", str(tmp_path)])
    report = {
        row["model_name"]: row for row in load(tmp_path, "test_report").to_pylist()
    }
    class_metrics = read_report(spark, tmp_path, "class_metrics")
    assert len(class_metrics) == 4 * len(report) > 0
    assert all(
        row.accuracy == approx(report[row.model_name]["accuracy"])
        for row in class_metrics
    )
