"""Model evaluation metrics per group of scored rows.

The true class is stored in a 0/1 `label` column. Every metric first aggregates the rows to
counts, so it tolerates data skewed towards a single model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import LABEL
from rxcadence.functions.activity import ACTIVE_DAYS, is_active
from rxcadence.operators.ordering import with_running_totals


def compute_exact_auc(
    scored: DataFrame,
    group_keys: Sequence[str],
    score_column: str,
    label_column: str = LABEL,
) -> DataFrame:
    """Compute ROC AUC as the fraction of correctly ranked (positive, negative) pairs.

    Ties count as half. Running totals of the negatives by score avoid materializing the pairs.
    """
    counts = _count_by_score(scored, group_keys, score_column, label_column)
    u_statistic = "sum(active * (running_other - other / 2))"
    return (
        with_running_totals(counts, group_keys, ["score"], ["other"])
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(active) AS active_scores"),
            F.expr("sum(other) AS other_scores"),
            F.expr(
                f"try_divide({u_statistic}, double(sum(active)) * sum(other)) AS roc_auc"
            ),
        )
    )


def compute_approx_auc(
    scored: DataFrame,
    group_keys: Sequence[str],
    score_column: str,
    label_column: str = LABEL,
    num_quantiles: int = 1_000,
) -> DataFrame:
    """Estimate ROC AUC in one aggregation, using quantiles of each class's scores.

    The error is at most 1.2 / `num_quantiles`, regardless of the score distribution.
    """
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles}D" for i in range(num_quantiles)
    )

    def build_quantiles_sql(class_label: int) -> str:
        class_scores = f"if({label_column} = {class_label}, {score_column}, NULL)"
        return f"percentile_approx({class_scores}, array({probabilities}), {10 * num_quantiles})"

    def build_u_statistic_sql(tie_break: int) -> str:
        merged_quantiles = (
            f"sort_array(concat(transform(active, q -> struct(q, {tie_break} AS side)),"
            " transform(other, q -> struct(q, 0 AS side))))"
        )
        positive_ranks = (
            f"transform({merged_quantiles}, (point, place) -> abs(point.side) * place)"
        )
        min_rank_sum = num_quantiles * (num_quantiles - 1) // 2
        return f"(aggregate({positive_ranks}, 0L, (total, place) -> total + place) - {min_rank_sum})"

    sketches = scored.groupBy(*group_keys).agg(
        F.expr(f"sum({label_column}) AS active_scores"),
        F.expr(f"sum(1 - {label_column}) AS other_scores"),
        F.expr(f"{build_quantiles_sql(1)} AS active"),
        F.expr(f"{build_quantiles_sql(0)} AS other"),
    )
    # Break ties once for and once against the positive class, so they count as half.
    auc_expr = f"({build_u_statistic_sql(1)} + {build_u_statistic_sql(-1)}) / {2 * num_quantiles * num_quantiles} AS approx_auc"
    return sketches.selectExpr(*group_keys, "active_scores", "other_scores", auc_expr)


def accuracy(prediction: Column, label_column: str = LABEL) -> Column:
    """Return an aggregate expression for the fraction of rows with a correct 0/1 `prediction`."""
    return F.avg((prediction == F.col(label_column)).cast("int"))


def class_metrics(
    scored: DataFrame,
    group_keys: Sequence[str],
    prediction: Column,
    label_column: str = LABEL,
) -> DataFrame:
    """Compute per-class and averaged precision, recall and F1, plus support and accuracy (0/0 = 0)."""
    count_aggs, class_metrics = [], []
    for class_label in (0, 1):
        true_positives, predicted_count, support = (
            f"hits_{class_label}",
            f"called_{class_label}",
            f"support_{class_label}",
        )
        count_aggs += [
            F.expr(
                f"count_if({label_column} = {class_label} AND _predicted = {class_label}) AS {true_positives}"
            ),
            F.expr(f"count_if(_predicted = {class_label}) AS {predicted_count}"),
            F.expr(f"count_if({label_column} = {class_label}) AS {support}"),
        ]
        denominators = {
            "precision": predicted_count,
            "recall": support,
            "f1": f"({predicted_count} + {support}) / 2",
        }
        class_metrics.append(
            {
                name: f"zeroifnull(try_divide({true_positives}, {denominator}))"
                for name, denominator in denominators.items()
            }
        )

    def build_report_row_sql(
        row_label: str, weight_0: str, weight_1: str, support: str
    ) -> str:
        weighted_means = (
            f"({weight_0} * {class_metrics[0][name]} + {weight_1} * {class_metrics[1][name]})"
            f" / ({weight_0} + {weight_1}) AS {name}"
            for name in class_metrics[0]
        )
        return f"struct('{row_label}' AS class_label, {', '.join(weighted_means)}, {support} AS support)"

    total_support = "support_0 + support_1"
    report_rows = (
        build_report_row_sql("0", "1", "0", "support_0"),
        build_report_row_sql("1", "0", "1", "support_1"),
        build_report_row_sql(
            "macro avg",
            "sign(support_0 + called_0)",
            "sign(support_1 + called_1)",
            total_support,
        ),
        build_report_row_sql("weighted avg", "support_0", "support_1", total_support),
    )
    confusion_counts = (
        scored.withColumn("_predicted", prediction)
        .groupBy(*group_keys)
        .agg(*count_aggs)
    )
    return confusion_counts.filter(f"{total_support} > 0").selectExpr(
        *group_keys,
        f"inline(array({', '.join(report_rows)}))",
        f"(hits_0 + hits_1) / ({total_support}) AS accuracy",
    )


def compute_idle_days_metrics(
    scored: DataFrame,
    group_keys: Sequence[str],
    actual_column: str,
    prediction_column: str,
    threshold: float = ACTIVE_DAYS,
) -> DataFrame:
    """Compute the MAE of predicted idle days, and the accuracy and AUC of derived activity flags."""
    flagged = scored.withColumns(
        {
            "_true": is_active(actual_column, threshold),
            "_flag": is_active(prediction_column, threshold),
        }
    )
    recall_sum = (
        "avg(_flag) FILTER (WHERE _true = 1) + avg(1 - _flag) FILTER (WHERE _true = 0)"
    )
    return flagged.groupBy(*group_keys).agg(
        F.expr("count(*) AS scores"),
        F.expr(
            f"avg(abs({actual_column} - {prediction_column})) AS mean_absolute_error"
        ),
        accuracy(F.col("_flag"), "_true").alias("flag_accuracy"),
        F.expr(f"({recall_sum}) / 2 AS flag_auc"),
    )


def compute_threshold_metrics(
    scored: DataFrame,
    group_keys: Sequence[str],
    score_column: str,
    label_column: str = LABEL,
) -> DataFrame:
    """Compute metrics using each distinct score as an inclusive threshold, highest score first."""
    counts = _count_by_score(scored, group_keys, score_column, label_column).withColumn(
        "step", F.lit(1)
    )
    totals = with_running_totals(
        counts, group_keys, [F.desc("score")], ["step", "active", "other"]
    )
    return totals.selectExpr(
        *group_keys,
        "running_step AS threshold_no",
        "score AS threshold",
        "running_active + running_other AS flagged",
        "running_active AS true_positives",
        "running_active / (running_active + running_other) AS precision",
        "zeroifnull(try_divide(running_active, total_active)) AS recall",
        "(running_active + total_other - running_other) / (total_active + total_other) AS accuracy",
    )


def count_by_label(
    df: DataFrame, group_keys: Sequence[str], label_column: str = LABEL
) -> DataFrame:
    """Count rows and distinct customers per group and label."""
    return df.groupBy(*group_keys, label_column).agg(
        F.expr("count(*) AS row_count"), F.expr("count(DISTINCT cust_no) AS customers")
    )


def _count_by_score(
    scored: DataFrame, group_keys: Sequence[str], score_column: str, label_column: str
) -> DataFrame:
    return scored.groupBy(*group_keys, F.col(score_column).alias("score")).agg(
        F.expr(f"sum({label_column}) AS active"),
        F.expr(f"sum(1 - {label_column}) AS other"),
    )
