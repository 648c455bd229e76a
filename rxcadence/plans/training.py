"""Jobs that prepare training data: label encoding, dataset splits, feature vectors and PCA."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxcadence.columns import LABEL
from rxcadence.models.reduction import PrincipalComponents, Scaling
from rxcadence.operators import splits
from rxcadence.operators.adherence import HAS_PRODUCT
from rxcadence.operators.customers import compute_customer_labels
from rxcadence.operators.encoding import (
    CategoryCodes,
    get_category_columns,
    estimate_vocabulary_sizes,
)
from rxcadence.operators.ordering import with_tolerant_rank
from rxcadence.operators.training import (
    LABELLED_ROW_COLUMNS,
    TrainingTable,
    build_training_table,
)
from rxcadence.plans.lines import read_lines, read_purchases
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import read_order_data, create_small_df
from rxcadence.sources.workspace import frees_scratch, materialize

EXPLAINED_VARIANCE_RATIO = 0.95
FIT_CUTOFF_DATE = datetime.date(2023, 1, 1)


def fit_label_encoder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a mapping from values to integer codes for each categorical column."""
    lines_df = read_lines(spark, data_dir)
    output = OutputFolder(spark, output_dir, "fit_label_encoder")
    return CategoryCodes.fit(lines_df, get_category_columns(lines_df), output).table


def apply_label_encoder(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: datetime.date = FIT_CUTOFF_DATE,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit on lines before `cutoff_date` and encode all lines. Unseen values get a fallback code."""
    lines_df = read_lines(spark, data_dir)
    output = OutputFolder(spark, output_dir, "apply_label_encoder")
    encoder = _fit_codes_before(lines_df, cutoff_date, output)
    return encoder.apply(lines_df.select("line_id", *encoder.columns), strict)


def unseen_categories(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: datetime.date = FIT_CUTOFF_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the out-of-vocabulary values for `apply_label_encoder`, to decide when to refit."""
    lines_df = read_lines(spark, data_dir)
    output = OutputFolder(spark, output_dir, "unseen_categories")
    date_col = F.col("transaction_dte")
    holdout_df = lines_df.filter(date_col.isNull() | (date_col >= cutoff_date))
    return _fit_codes_before(lines_df, cutoff_date, output).unseen(holdout_df)


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each categorical column without fitting the encoder."""
    lines_df = read_lines(spark, data_dir)
    return estimate_vocabulary_sizes(lines_df, get_category_columns(lines_df))


def split_by_customer(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Split customers 70/20/10 into train, validation and test sets."""
    customer_lines_df = read_lines(spark, data_dir).filter("cust_no IS NOT NULL")
    customers_df = materialize(customer_lines_df.select("cust_no").distinct())
    return customers_df.withColumn(
        "split", splits.assign_customer_split(customers_df, seed=seed)
    )


def split_rows(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Split order lines 60/20/20 into train, validation and test sets."""
    lines_df = read_lines(spark, data_dir).select("line_id")
    return lines_df.withColumn(
        "split", splits.assign_row_split(lines_df, "line_id", seed=seed)
    )


def split_summary(
    spark: SparkSession, data_dir: str, seed: int = splits.SEED
) -> DataFrame:
    """Summarize the size and class balance of each split from `split_by_customer`."""
    line_count = F.count("*").alias("line_count")
    customers_df = materialize(
        compute_customer_labels(read_lines(spark, data_dir), line_count)
    )
    split_col = splits.assign_customer_split(customers_df, seed=seed)
    return splits.summarize_split_balance(customers_df.withColumn("split", split_col))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows and customers per split and label without building features."""
    purchases_df = read_purchases(spark, data_dir).filter(HAS_PRODUCT)
    labels_df = compute_customer_labels(read_lines(spark, data_dir)).select(
        "cust_no", LABEL
    )
    customers_df = materialize(
        purchases_df.groupBy("cust_no").count().join(labels_df, "cust_no")
    )
    return customers_df.groupBy(
        splits.assign_customer_split(customers_df).alias("split"), LABEL
    ).agg(F.sum("count").alias("row_count"), F.count("*").alias("customers"))


def stratified_customer_folds(
    spark: SparkSession, data_dir: str, num_folds: int = 3
) -> DataFrame:
    """Assign customers to cross-validation folds, stratified by label."""
    customers_df = compute_customer_labels(read_lines(spark, data_dir)).select(
        "cust_no", LABEL
    )
    return splits.with_stratified_fold(customers_df, num_folds)


def training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled, all-numeric table of order features and save the category codes."""
    return _build_encoded_table(
        data_dir, OutputFolder(spark, output_dir, "training_table")
    ).packed()


def save_splits(data_dir: str, output: OutputFolder) -> TrainingTable:
    """Split the training table by customer, write the three splits as CSV and read them back."""
    table = build_training_table(
        read_order_data(output.spark, data_dir), output, split=True
    )
    output.write_splits(table.rows.drop("transaction_dte"))
    return table.with_rows(output.read_splits())


@frees_scratch
def write_splits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train, validation and test splits as CSV and return the reloaded data."""
    return save_splits(
        data_dir, OutputFolder(spark, output_dir, "write_splits")
    ).packed("split")


def customer_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's history as aligned arrays, one per feature, for sequence models."""
    output = OutputFolder(spark, output_dir, "customer_sequences")
    return _build_encoded_table(data_dir, output).sequences()


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assemble a feature vector per training row and save the feature names in vector order."""
    output = OutputFolder(spark, output_dir, "assemble_features")
    table = _build_encoded_table(data_dir, output)
    names_df = create_small_df(
        spark, enumerate(table.features), "index int, feature string"
    )
    output.write_report("feature_names", names_df)
    return table.assembled().withMetadata("features", {"names": table.features})


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feature vectors with each feature scaled to zero mean and unit variance."""
    table = _build_encoded_table(
        data_dir, OutputFolder(spark, output_dir, "standardize")
    ).stored()
    scaler = Scaling.fit(table.rows, table.features)
    return table.rows.select(*LABELLED_ROW_COLUMNS, scaler.column().alias("features"))


@frees_scratch
def pca_variance(
    spark: SparkSession,
    data_dir: str,
    variance_ratio: float = EXPLAINED_VARIANCE_RATIO,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the fewest principal components that explain over `variance_ratio` of the variance."""
    _, pca = _fit_pca(
        data_dir, variance_ratio, OutputFolder(spark, output_dir, "pca_variance")
    )
    return pca.variance_table(spark)


def pca_project(
    spark: SparkSession,
    data_dir: str,
    variance_ratio: float = EXPLAINED_VARIANCE_RATIO,
    output_dir: str | None = None,
) -> DataFrame:
    """Project each training row onto the components selected by `pca_variance`."""
    table, pca = _fit_pca(
        data_dir, variance_ratio, OutputFolder(spark, output_dir, "pca_project")
    )
    return pca.with_scores(table.rows).select(*LABELLED_ROW_COLUMNS, "scores")


@frees_scratch
def pca_top_loadings(
    spark: SparkSession,
    data_dir: str,
    num_components: int = 10,
    num_features: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the top features by absolute loading for each leading `pca_variance` component."""
    output = OutputFolder(spark, output_dir, "pca_top_loadings")
    _, pca = _fit_pca(data_dir, EXPLAINED_VARIANCE_RATIO, output)
    loadings_df = pca.leading(num_components).loading_table(spark)
    return (
        with_tolerant_rank(
            loadings_df, ["component"], F.abs("weight"), "feature", "loading_rank"
        )
        .filter(F.col("loading_rank") <= num_features)
        .select("component", "loading_rank", "feature", "weight")
    )


def _fit_codes_before(
    lines_df: DataFrame, cutoff_date: datetime.date, output: OutputFolder
) -> CategoryCodes:
    fit_df = lines_df.filter(F.col("transaction_dte") < cutoff_date)
    return CategoryCodes.fit(fit_df, get_category_columns(lines_df), output)


def _build_encoded_table(data_dir: str, output: OutputFolder) -> TrainingTable:
    return build_training_table(read_order_data(output.spark, data_dir), output)


def _fit_pca(
    data_dir: str, variance_ratio: float, output: OutputFolder
) -> tuple[TrainingTable, PrincipalComponents]:
    table = _build_encoded_table(data_dir, output).stored()
    pca = PrincipalComponents.fit(table.rows, table.features).explaining(variance_ratio)
    pca.save(output)
    return table, pca
