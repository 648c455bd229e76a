"""Jobs for customer complaints and sentiment analysis."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.models import sentiment
from rxcadence.operators.complaints import filled_slots
from rxcadence.operators.metrics import accuracy
from rxcadence.plans.lines import read_lines
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_table


def complaint_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide order table into one row per non-empty complaint slot."""
    return filled_slots(read_lines(spark, data_dir))


def train_sentiment_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the complaint sentiment model, and report its accuracy on each split."""
    output = OutputFolder(spark, output_dir, "train_sentiment_model")
    examples, model = _fit_sentiment_model(data_dir, output)
    predictions = output.write_table(
        "rated_texts",
        sentiment.with_predicted_sentiment(model, examples).select(
            "label_id", "sentiment", "split", "predicted_sentiment"
        ),
    )
    accuracy_by_split = predictions.groupBy("split").agg(
        F.count("*").alias("texts"),
        accuracy(F.col("predicted_sentiment"), "sentiment").alias("accuracy"),
    )
    output.write_report("sentiment_accuracy", accuracy_by_split)
    return predictions


def complaint_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's sentiment from their complaint texts; neutral if they have none."""
    _, model = _fit_sentiment_model(
        data_dir, OutputFolder(spark, output_dir, "complaint_sentiment")
    )
    return sentiment.customer_sentiment(read_lines(spark, data_dir), model)


def _fit_sentiment_model(
    data_dir: str, output: OutputFolder
) -> tuple[DataFrame, PipelineModel]:
    examples = sentiment.rated_texts(
        read_table(output.spark, data_dir, "complaint_labels")
    )
    model = sentiment.fit_sentiment(examples.filter("split = 'train'"))
    output.write("sentiment_model", model.save)
    return examples, model
