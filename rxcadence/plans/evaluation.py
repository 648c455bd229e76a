"""Jobs that evaluate the model scores logged in the `baseline_scores` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import LABEL
from rxcadence.functions.activity import (
    ACTIVE_DAYS,
    REORDER_PROBABILITY,
    is_active,
    predicted_class,
    reorder_flag,
)
from rxcadence.operators import metrics
from rxcadence.operators.cohorts import (
    DEFAULT_SEGMENT,
    filter_by_segment,
    filter_by_customers,
)
from rxcadence.plans.lines import read_lines
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table
from rxcadence.sources.workspace import frees_scratch, materialize

TARGET_COLUMN = "days_since_last_order"
MODEL_SET_KEYS = ("model_name", "set_name")


def reorder_flags(
    spark: SparkSession,
    data_dir: str,
    threshold: float = REORDER_PROBABILITY,
    active_days: float = ACTIVE_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert logged probabilities and predicted days to flags, and write them as CSV."""
    scores = _read_deduplicated_events(
        spark, data_dir, "model_name", "cust_no", "probability", "predicted_days"
    )
    flagged = materialize(
        scores.select(
            "score_id",
            "model_name",
            "cust_no",
            F.col("probability").alias("probability_reorder"),
            reorder_flag("probability", threshold).alias("flag_reorder"),
            "predicted_days",
            is_active("predicted_days", active_days).alias("predicted_flag"),
        )
    )
    OutputFolder(spark, output_dir, "reorder_flags").write_csv("reorder_flags", flagged)
    return flagged


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each model on each evaluation set."""
    scored = _read_labelled_probabilities(spark, data_dir, *MODEL_SET_KEYS)
    return metrics.compute_exact_auc(scored, MODEL_SET_KEYS, "probability")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC from quantile sketches, for long-term monitoring."""
    scored = _read_labelled_probabilities(spark, data_dir, "model_name", "scored_on")
    monthly = scored.withColumn("score_month", F.trunc("scored_on", "month"))
    return metrics.compute_approx_auc(
        monthly, ["model_name", "score_month"], "probability"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with averages, by model and set."""
    scored = _read_labelled_probabilities(spark, data_dir, *MODEL_SET_KEYS)
    return metrics.class_metrics(scored, MODEL_SET_KEYS, predicted_class("probability"))


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the predicted idle days and the activity flags derived from them."""
    scored = _read_deduplicated_events(
        spark, data_dir, *MODEL_SET_KEYS, TARGET_COLUMN, "predicted_days"
    )
    labelled = scored.dropna(subset=[TARGET_COLUMN, "predicted_days"])
    return metrics.compute_idle_days_metrics(
        labelled, MODEL_SET_KEYS, TARGET_COLUMN, "predicted_days"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics at every possible reorder threshold on each model's validation scores."""
    scored = _read_labelled_probabilities(spark, data_dir, *MODEL_SET_KEYS).filter(
        "set_name = 'validation'"
    )
    return metrics.compute_threshold_metrics(scored, ["model_name"], "probability")


@frees_scratch
def model_test_report(
    spark: SparkSession,
    data_dir: str,
    segment: str | None = DEFAULT_SEGMENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each model's test metrics for the customers of one product segment."""
    test_scores = _read_labelled_probabilities(
        spark, data_dir, *MODEL_SET_KEYS, "cust_no"
    ).filter("set_name = 'test'")
    segment_lines = filter_by_segment(read_lines(spark, data_dir), segment)
    scored = materialize(
        filter_by_customers(test_scores, segment_lines, salt_by="score_id")
    )
    group_keys = ["model_name"]
    accuracies = scored.groupBy(*group_keys).agg(
        F.count("*").alias("scores"),
        metrics.accuracy(predicted_class("probability")).alias("accuracy"),
        metrics.accuracy(reorder_flag("probability")).alias("reorder_accuracy"),
    )
    report = accuracies.join(
        metrics.compute_exact_auc(scored, group_keys, "probability"), group_keys
    ).select(
        *group_keys,
        "scores",
        "active_scores",
        "roc_auc",
        "accuracy",
        "reorder_accuracy",
    )
    output = OutputFolder(spark, output_dir, "model_test_report")
    class_metrics = metrics.class_metrics(
        scored, group_keys, predicted_class("probability")
    )
    output.write_report("class_metrics", class_metrics)
    return output.write_table("test_report", report)


def _read_deduplicated_events(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated scoring events. Duplicates are identical, so no tie-breaker is needed."""
    return (
        read_table(spark, data_dir, "baseline_scores")
        .select("score_id", *columns)
        .distinct()
    )


def _read_labelled_probabilities(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the events that have both a probability and a ground-truth label."""
    events = _read_deduplicated_events(
        spark, data_dir, *columns, "probability", TARGET_COLUMN
    )
    labelled = events.filter(f"probability IS NOT NULL AND {TARGET_COLUMN} IS NOT NULL")
    return labelled.withColumn(LABEL, is_active(TARGET_COLUMN))
