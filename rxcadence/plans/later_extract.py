"""Jobs that score a later extract of CSV exports with a saved model, without refitting."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from rxcadence.models.experiment import ALL_ROWS, Experiment
from rxcadence.models.growth import Setting
from rxcadence.plans import modelling, scoring
from rxcadence.plans.exports import Exports, load_by_header
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data
from rxcadence.sources.workspace import frees_scratch

LATER_AS_OF = datetime.date(2024, 7, 1)


@frees_scratch
def score_extract_orders(
    spark: SparkSession, model_dir: str, extract: Exports, output_dir: str | None = None
) -> DataFrame:
    """Score every purchase in an extract with the classifier saved in `model_dir` by any job."""
    output = OutputFolder(spark, output_dir, "score_extract_orders")
    return scoring.score_purchases(
        load_by_header(spark, extract, output), model_dir, output
    )


@frees_scratch
def score_extract_customers(
    spark: SparkSession,
    model_dir: str,
    extract: Exports,
    as_of: datetime.date = LATER_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the customers in an extract with the recency or lapse model saved in `model_dir`."""
    output = OutputFolder(spark, output_dir, "score_extract_customers")
    return scoring.score_customers(
        load_by_header(spark, extract, output), model_dir, as_of, output
    )


@frees_scratch
def score_later_orders(
    spark: SparkSession,
    data_dir: str,
    hyperparams: Setting = modelling.DEFAULT_SETTING,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save an activity model on PCA features, then score the later extract with it.

    Categorical encoding, scaling and PCA are fitted on all of `order_lines`.
    """
    output = OutputFolder(spark, output_dir, "score_later_orders")
    data = read_order_data(spark, data_dir)
    model_folder = OutputFolder(spark, output.path("model"))
    experiment = Experiment.on_activity(data, model_folder, learn_where=ALL_ROWS)
    experiment.reduced(modelling.COMPONENTS).train(hyperparams, stop_early=True)
    return score_extract_orders(spark, output.path("model"), data_dir, output.root)


def score_later_customers(
    spark: SparkSession,
    data_dir: str,
    hyperparams: Setting = modelling.DEFAULT_SETTING,
    as_of: datetime.date = LATER_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save the recency model, then predict customer activity in the later extract."""
    output = OutputFolder(spark, output_dir, "score_later_customers")
    modelling.recency_model_job(
        spark, data_dir, hyperparams, output_dir=output.path("model")
    )
    return score_extract_customers(
        spark, output.path("model"), data_dir, as_of, output.root
    )
