"""Build labelled, all-numeric training tables from order features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, NumericType

from rxcadence.columns import (
    HISTORY_ORDER,
    LABEL,
    ROW_KEY,
    column_array_sql,
    quote_identifiers,
)
from rxcadence.functions.names import NAME_KEYS
from rxcadence.operators.cohorts import drop_complaint_columns
from rxcadence.operators.customers import compute_customer_labels
from rxcadence.operators.encoding import (
    CategoryCodes,
    get_category_columns,
    get_distinct_category_values,
)
from rxcadence.operators.features import LABEL_SOURCE, LineFeatures, get_columns_of_type
from rxcadence.operators.ordering import with_group_position
from rxcadence.operators.skew import LookupTable, get_partition_count
from rxcadence.operators.splits import assign_customer_split
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import OrderData
from rxcadence.sources.workspace import materialize, materialize_with_total

LABELLED_ROW_COLUMNS = (*ROW_KEY, "cust_no", LABEL)
SEQUENCE_CHUNK_SIZE = 1_000

_LABEL_LEAKAGE_COLUMNS = ("inactive_flag", LABEL_SOURCE, "days_since_prev")
_REDUNDANT_COLUMNS = ("product_atc", "dominant_refill_trend")
_EXCLUDED_COLUMNS = (*_LABEL_LEAKAGE_COLUMNS, *_REDUNDANT_COLUMNS)
NON_FEATURE_COLUMNS = frozenset((*LABELLED_ROW_COLUMNS, "split", *_EXCLUDED_COLUMNS))

_PACKED_TYPES = {
    "category_codes": "bigint",
    "integer_features": "bigint",
    "double_features": "double",
}


@dataclass(frozen=True)
class TrainingTable:
    """Labelled rows and their feature column names, grouped by type."""

    rows: DataFrame
    categories: tuple[str, ...]
    integers: tuple[str, ...]
    doubles: tuple[str, ...]

    @classmethod
    def of(cls, rows: DataFrame) -> TrainingTable:
        """Use all string and numeric columns as features, except `NON_FEATURE_COLUMNS`."""
        column_groups = (
            get_category_columns(rows),
            get_columns_of_type(rows, IntegralType),
            get_columns_of_type(rows, FractionalType),
        )
        return cls(
            rows,
            *(
                tuple(sorted(set(names) - NON_FEATURE_COLUMNS))
                for names in column_groups
            ),
        )

    @property
    def features(self) -> list[str]:
        """All feature names, in feature vector order."""
        return sorted(self.categories + self.integers + self.doubles)

    def with_rows(self, rows: DataFrame) -> TrainingTable:
        return replace(self, rows=rows)

    def stored(self) -> TrainingTable:
        """Materialize the table to avoid recomputing it on each pass."""
        return self.with_rows(materialize(self.rows, compression="zstd"))

    def packed(self, *extra_columns: str) -> DataFrame:
        """Return the keys, the label and one array per feature type."""
        groups = zip(
            _PACKED_TYPES.items(), (self.categories, self.integers, self.doubles)
        )
        arrays = (
            f"{column_array_sql(columns, dtype)} AS {name}"
            for (name, dtype), columns in groups
        )
        return self.rows.selectExpr(*LABELLED_ROW_COLUMNS, *arrays, *extra_columns)

    def assembled(self) -> DataFrame:
        """Return the keys, the label and all features as a single array of doubles."""
        return self.rows.selectExpr(
            *LABELLED_ROW_COLUMNS, f"{column_array_sql(self.features)} AS features"
        )

    def sequences(self, chunk_rows: int = SEQUENCE_CHUNK_SIZE) -> DataFrame:
        """Return customer histories as aligned per-feature arrays, in chunks of `chunk_rows`."""
        keys, row_count = materialize_with_total(
            self.rows.select("cust_no", *HISTORY_ORDER)
        )
        lengths = keys.groupBy("cust_no").agg(F.expr("count(*) AS length"))
        long_histories = LookupTable(
            lengths.filter(f"length > {chunk_rows:d}"), ["cust_no"]
        )
        rows = self.packed("transaction_dte")
        chunked = rows.withColumn("chunk_no", F.lit(0))
        # Only multi-chunk histories need row numbers and the shuffle required to compute them.
        if not long_histories.table.isEmpty():
            numbered = with_group_position(
                long_histories.attach(keys, "left_semi"), ["cust_no"], HISTORY_ORDER
            )
            chunk_no = f"int((position - 1) DIV {chunk_rows:d}) AS chunk_no"
            chunks = numbered.selectExpr(*ROW_KEY, chunk_no).hint("merge")
            with_length = long_histories.attach(chunked, "left")
            multi_chunk = with_length.filter(
                f"zeroifnull(length) > {chunk_rows:d}"
            ).drop("chunk_no")
            chunked = with_length.filter("length IS NULL").unionByName(
                multi_chunk.join(chunks, [*ROW_KEY])
            )
        step_sql = f"struct({', '.join((*HISTORY_ORDER, *_PACKED_TYPES))})"
        return (
            chunked.repartition(
                get_partition_count(rows.sparkSession, row_count), "cust_no", "chunk_no"
            )
            .groupBy("cust_no", "chunk_no", LABEL)
            .agg(F.expr(f"sort_array(collect_list({step_sql})) AS steps"))
            .selectExpr(
                "cust_no",
                "chunk_no",
                LABEL,
                *(f"steps.{name} AS {name}" for name in ROW_KEY),
                *(
                    f"transform(steps[0].{name},"
                    f" (_, i) -> transform(steps, step -> step.{name}[i])) AS {name}"
                    for name in _PACKED_TYPES
                ),
            )
        )


def build_training_table(
    data: OrderData,
    output: OutputFolder,
    *,
    split: bool = False,
    learn_where: str = "true",
    customer_features: DataFrame | None = None,
) -> TrainingTable:
    """Build a table of order features with customer labels and encoded categorical columns.

    If `split` is true, customers are split into train, validation and test. Category codes are fit
    on the customers matching `learn_where`, such as "split = 'train'", and saved to `output`.
    The numeric columns of `customer_features` (one row per customer) are added as features.
    """
    customer_attrs = compute_customer_labels(data.lines).select("cust_no", LABEL)
    if customer_features is not None:
        customer_attrs = customer_attrs.join(customer_features, "cust_no", "left")
    features = LineFeatures.of(
        data._replace(lines=drop_complaint_columns(data.lines)), customer_attrs
    )
    extra_columns = {}
    if split:
        customers = materialize(features.summaries.table.select("cust_no").distinct())
        extra_columns["split"] = assign_customer_split(customers)
    table = TrainingTable.of(features.empty())
    sources = [features.catalog.attach(features.lines, "left_semi"), features.refills]
    in_fit_set = F.expr(learn_where)
    flagged = (
        df.withColumns(extra_columns).withColumn("is_learned", in_fit_set)
        for df in sources
    )
    codes = _fit_category_codes(
        *flagged, features.catalog.table, table.categories, output
    )
    rows = _encode_features(features, codes).joined(
        without=(*_EXCLUDED_COLUMNS, "prev_transaction_dte")
    )
    selected = rows.selectExpr(
        *quote_identifiers((*LABELLED_ROW_COLUMNS, "transaction_dte", *table.features))
    )
    return table.with_rows(selected.withColumns(extra_columns))


def _fit_category_codes(
    lines: DataFrame,
    refills: DataFrame,
    catalog: DataFrame,
    categories: Sequence[str],
    output: OutputFolder,
) -> CategoryCodes:
    """Fit category codes on the feature table's source tables and save them.

    The saved codes are keyed by normalized name and the returned codes by raw spelling, so names
    are normalized once per spelling rather than once per row. Likewise, distinct pharmacodes are
    extracted with the lines' category values, so catalog values come from one row per product sold.
    """

    def get_distinct_values(rows: DataFrame, *extra_columns: str) -> DataFrame:
        columns = [*sorted(set(categories) & set(rows.columns)), *extra_columns]
        return get_distinct_category_values(
            rows, columns, F.expr("bool_or(is_learned) AS is_learned")
        )

    join_key = "official_pharmacode"
    line_values = get_distinct_values(
        lines.withColumn(join_key, F.col(join_key).cast("string")), join_key
    )
    order_values = materialize(line_values.union(get_distinct_values(refills)))
    sold_products = order_values.filter(F.col("column_name") == join_key).withColumn(
        join_key, F.col("value").try_cast("long")
    )
    raw_values = order_values.filter(F.col("column_name") != join_key).union(
        get_distinct_values(catalog.join(sold_products, join_key))
    )
    normalized_names = (
        F.when(F.col("column_name") == name, normalize("value"))
        for name, normalize in NAME_KEYS.items()
    )
    spelling_columns = {
        "spelling": F.col("value"),
        "value": F.coalesce(*normalized_names, "value"),
    }
    spellings = materialize(raw_values.withColumns(spelling_columns))
    vocabulary = (
        spellings.filter("is_learned").select("column_name", "value").distinct()
    )
    return CategoryCodes.from_values(vocabulary, categories, output).with_spellings(
        spellings
    )


def _encode_features(features: LineFeatures, codes: CategoryCodes) -> LineFeatures:
    """Encode the source tables before joining them to keep strings out of the wide shuffle."""
    lines = codes.apply(features.lines)
    numeric_columns = get_columns_of_type(lines, NumericType)
    catalog = codes.apply(features.catalog.table, salt_by="official_pharmacode")
    return replace(
        features,
        lines=lines.selectExpr(
            "transaction_dte", "product_atc", *quote_identifiers(numeric_columns)
        ),
        catalog=LookupTable(catalog, features.catalog.keys),
        encode=codes.apply,
        code_bits=codes.bits(),
    )
