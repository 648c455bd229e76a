"""Load or preprocess CSV exports, train a model, score with it and report on test scores."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rxcadence.functions.activity import DEFAULT_AS_OF
from rxcadence.models.saved import CUSTOMER_KEY, SavedModel
from rxcadence.operators.cohorts import DEFAULT_SEGMENT
from rxcadence.operators.customers import FEATURE_PRESETS
from rxcadence.plans import evaluation, exports, lines, modelling, scoring
from rxcadence.session import build_session
from rxcadence.sources.exports import ExportLocations
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data

PREVIEW_ROWS, PREVIEW_COLUMNS = 10, 8

MODELS = {
    "tuned": modelling.activity_model_job,
    "default": modelling.reorder_scoring_job,
    "regularized": modelling.regularized_reorder_model,
    "components": modelling.pca_activity_model,
    "sentiment": modelling.sentiment_activity_model,
    "cross-validated": modelling.cross_validated_model,
    "recency": modelling.recency_model_job,
    "lapse": modelling.lapse_forecast,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rxcadence", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.add_argument("--output", required=True, help="folder for the results")
        options.set_defaults(run=run)
        return options

    segment = {"default": DEFAULT_SEGMENT, "help": 'a product segment, or "all"'}
    data = {"required": True, "help": "folder of the input tables"}

    def export_command(run) -> argparse.ArgumentParser:
        options = command(run)
        for export in ExportLocations._fields:
            options.add_argument(
                f"--{export}", required=True, help="a CSV file or folder"
            )
        return options

    options = export_command(load)
    options.add_argument(
        "--date-format", help="a second way to write dates, such as dd.MM.yyyy"
    )
    options.add_argument("--segment", help="keep only this product segment")
    options.add_argument(
        "--start-date", type=datetime.date.fromisoformat, help="first order day"
    )
    options.add_argument("--address-type", help="keep only this address type")
    options.add_argument(
        "--exclude-type", help="drop the customers who bought this product type"
    )

    options = export_command(preprocess)
    options.add_argument("--segment", **segment)
    options.add_argument("--preset", choices=FEATURE_PRESETS, default="more")

    export_command(features)

    options = command(train)
    options.add_argument("--data", **data)
    options.add_argument("--model", choices=MODELS, default="default")
    options.add_argument(
        "--sample", type=float, help="share of the customers, for a quick run"
    )

    options = command(score)
    options.add_argument("--data", **data)
    options.add_argument("--model", help="output folder of the train command")
    options.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="the day on which a recency or lapse model judges the customers",
    )

    options = command(report)
    options.add_argument("--data", **data)
    options.add_argument("--segment", **segment)
    return parser


def load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn CSV exports with any order columns into the input tables of the other commands."""
    locations = ExportLocations(options.orders, options.articles, options.molecules)
    return exports.load_wide_exports(
        spark,
        locations,
        options.date_format,
        options.output,
        segment=options.segment,
        start_date=options.start_date,
        address_type=options.address_type,
        excluded_type=options.exclude_type,
    )


def preprocess(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the CSV exports into one segment's customer feature table."""
    locations = ExportLocations(options.orders, options.articles, options.molecules)
    return exports.preprocess_segment_exports(
        spark,
        locations,
        options.segment,
        options.preset,
        options.output,
        by_header=True,
    )


def features(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the CSV exports into the feature table with one row per purchase."""
    locations = ExportLocations(options.orders, options.articles, options.molecules)
    return exports.preprocess_by_header(spark, locations, options.output)


def train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train a model and save it with its reports."""
    data_dir = options.data
    if options.sample is not None:
        data_dir = f"{options.output}/sample"
        lines.tiny_customer_sample(spark, options.data, options.sample, data_dir)
    return MODELS[options.model](spark, data_dir, output_dir=options.output)


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score all purchases or all customers, whichever the saved model was trained on."""
    if options.model and SavedModel.load(spark, options.model).key == CUSTOMER_KEY:
        data = read_order_data(spark, options.data)
        output = OutputFolder(spark, options.output)
        return scoring.score_customers(data, options.model, options.as_of, output)
    return scoring.saved_model_scores(
        spark, options.data, options.model, options.output
    )


def report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the test quality of the logged models for one segment."""
    return evaluation.model_test_report(
        spark, options.data, options.segment, options.output
    )


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxcadence").setLevel(logging.INFO)
    result = options.run(build_session(), options)
    result.select(result.columns[:PREVIEW_COLUMNS]).show(PREVIEW_ROWS)
