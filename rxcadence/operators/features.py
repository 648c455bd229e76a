"""Build the order-level feature table by joining customers' refill features to their lines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from rxcadence.columns import (
    CUSTOMER_PRODUCT,
    PREVIOUS_PURCHASE,
    ROW_KEY,
    REFILL_METRICS,
    column_array_sql,
    quote_identifiers,
)
from rxcadence.functions.names import NAME_KEYS
from rxcadence.functions.refills import (
    change_factors,
    prevailing_trend,
    refill_metrics,
    switch_scores,
)
from rxcadence.operators.adherence import (
    HAS_PRODUCT,
    summarize_adherence,
    build_supply_lookup,
)
from rxcadence.operators.customers import compute_product_affinity, materialize_history
from rxcadence.operators.enrichment import (
    with_drug_class,
    enrich,
    build_product_catalog,
    purchases,
)
from rxcadence.operators.history import compute_mean_supply
from rxcadence.operators.skew import CoPartitioner, LookupTable
from rxcadence.operators.trends import (
    compute_composite_trends,
    latest_purchase_date,
    compute_trend_risk,
)
from rxcadence.sources.tables import OrderData
from rxcadence.sources.workspace import materialize

# Preserve nulls in this column: 0 idle days would label the customer as active.
LABEL_SOURCE = "days_since_last_order"

_WORD_BITS = 64


@dataclass(frozen=True)
class LineFeatures:
    """Components of the feature table, for enriched rows that have a customer and a product.

    `measures` joins `refills` with the `summaries` per customer and product. These features are
    computed from seven narrow columns. The wide `lines` are shuffled only once, before the
    summaries are joined to them. `encode` maps categorical refill columns to integer codes.
    Encoded columns are bit-packed to their `code_bits` width to reduce shuffle size.
    """

    lines: DataFrame
    catalog: LookupTable
    refills: DataFrame
    summaries: LookupTable
    encode: Callable[[DataFrame], DataFrame]
    code_bits: Mapping[str, int]

    @classmethod
    def of(
        cls, data: OrderData, customer_features: DataFrame | None = None
    ) -> LineFeatures:
        """Compute the features, joining any extra `customer_features` (one row per customer)."""
        catalog = build_product_catalog(data.articles, data.molecules)
        purchases_df = materialize(purchases(enrich(data.lines, catalog)))
        supply = build_supply_lookup(purchases_df)
        history = materialize_history(purchases_df, supply)
        refills = history.filter(HAS_PRODUCT).selectExpr(
            *ROW_KEY,
            *CUSTOMER_PRODUCT,
            "mixed_dot",
            *PREVIOUS_PURCHASE,
            *REFILL_METRICS,
        )
        summaries = LookupTable(
            _build_customer_product_features(history, supply, customer_features),
            CUSTOMER_PRODUCT,
        )
        lines = with_drug_class(data.lines).filter(
            f"cust_no IS NOT NULL AND {HAS_PRODUCT}"
        )
        return cls(lines, catalog, refills, summaries, lambda df: df, {})

    @cached_property
    def measures(self) -> DataFrame:
        return self.summaries.attach(self.refills).withColumns(switch_scores())

    def table(self) -> DataFrame:
        """Return all line columns and features, with zero-filled numerics and normalized names."""
        return with_normalized_names(
            self.joined(), spelled_in=self.catalog.attach(self.lines)
        )

    def select(self, columns: Sequence[str]) -> DataFrame:
        """Select `columns` from `table`, joining the lines only if a column requires them."""
        measures_only = set(columns) <= set(self._measure_columns)
        df = fill_numeric_nulls(self.measures) if measures_only else self.table()
        return df.selectExpr(*quote_identifiers(columns))

    def joined(self, without: Collection[str] = ()) -> DataFrame:
        """Return `table` before name normalization, excluding the columns in `without`."""
        join_keys = (
            ["line_id"] if self.summaries.is_small else [*CUSTOMER_PRODUCT, "line_id"]
        )
        drop_columns = set(without).difference(CUSTOMER_PRODUCT)
        duplicate_columns = {*CUSTOMER_PRODUCT, "mixed_dot"}.difference(join_keys)
        line_keys = ("line_id", "official_pharmacode", *CUSTOMER_PRODUCT)
        lines, line_exprs = _pack_columns(
            self.lines.drop(*drop_columns), "_line", line_keys, self.code_bits
        )
        # Drug classes are compared as strings, so compute the changes before encoding.
        change_exprs = change_factors()
        # Refill metrics can be recomputed from the gap and the supply, so shuffle only those two.
        metric_exprs = refill_metrics()
        refills = self.encode(self.refills.withColumns(change_exprs)).drop(
            *duplicate_columns, *metric_exprs
        )
        refills = refills.drop(
            *drop_columns.difference(["days_since_prev", "prev_median_dot"])
        )
        refills, refill_exprs = _pack_columns(
            refills, "_refill", (*join_keys, "match_no"), self.code_bits
        )
        # Avoid broadcasting lines or refills: both grow with the data and file sizes understate them.
        if self.summaries.is_small:
            joined_df = self.summaries.attach(
                lines.join(refills.hint("merge"), join_keys)
            )
        else:
            partitioner = CoPartitioner(self.refills, CUSTOMER_PRODUCT, "line_id")
            summaries = partitioner.of_table(self.summaries.table)
            joined_df = (
                partitioner.of_rows(lines)
                .join(partitioner.of_rows(refills).hint("merge"), ["_part", *join_keys])
                .join(summaries.hint("merge"), ["_part", *CUSTOMER_PRODUCT])
            )
        enriched = self.catalog.attach(joined_df, also_on=["match_no"])
        score_exprs = switch_scores({name: F.col(name) for name in change_exprs})
        unpacked = enriched.selectExpr("*", *line_exprs, *refill_exprs).withColumns(
            metric_exprs | score_exprs
        )
        leading_columns = (
            "official_pharmacode",
            "match_no",
            "line_id",
            *self.catalog.table.columns,
        )
        columns = dict.fromkeys(
            (*leading_columns, *self.lines.columns, *self._measure_columns)
        )
        projected = unpacked.selectExpr(
            *quote_identifiers(name for name in columns if name not in without)
        )
        return fill_numeric_nulls(projected, exempt=[*ROW_KEY, LABEL_SOURCE])

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the columns of `table`, without preparing any joins."""
        dfs = (self.lines, self.catalog.table, self.refills, self.summaries.table)
        fields = {field.name: field for df in dfs for field in df.schema}
        empty_df = self.lines.sparkSession.createDataFrame(
            [], StructType(list(fields.values()))
        )
        return empty_df.withColumns(switch_scores())

    @property
    def _measure_columns(self) -> list[str]:
        return [*self.refills.columns, *self.summaries.table.columns, *switch_scores()]


def get_columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def fill_numeric_nulls(df: DataFrame, exempt: Collection[str] = ()) -> DataFrame:
    """Fill numeric nulls with 0, except in `exempt`. Strings, dates and NaN are unchanged."""
    fill_columns = set(
        quote_identifiers(set(get_columns_of_type(df, NumericType)).difference(exempt))
    )
    columns = quote_identifiers(df.columns)
    return df.selectExpr(
        *(f"zeroifnull({c}) AS {c}" if c in fill_columns else c for c in columns)
    )


def with_normalized_names(
    lines: DataFrame, spelled_in: DataFrame | None = None
) -> DataFrame:
    """Replace any company, product and molecule names in `lines` with their normalized keys.

    Normalization uses several regular expressions, so it runs once per distinct value. Each column
    has its own lookup, because the number of value combinations grows with the row count.
    `spelled_in` is an optional source of the same raw names that is cheaper to scan.
    """
    name_columns = [column for column in NAME_KEYS if column in lines.columns]
    unpivot_expr = (
        f"posexplode({column_array_sql(name_columns, 'string')}) AS (place, text)"
    )
    source = lines if spelled_in is None else spelled_in
    raw_names = materialize(source.selectExpr(unpivot_expr).distinct())
    packed, unpack_exprs = _pack_columns(
        lines, "_others", ("line_id", *name_columns), {}
    )
    for index, column in enumerate(name_columns):
        # Wrap the join key in a struct to make the join null-safe.
        name_mapping = raw_names.filter(f"place = {index}").select(
            F.struct("text").alias("_spelling"), NAME_KEYS[column]("text").alias(column)
        )
        keyed = packed.withColumn(
            "_spelling", F.expr(f"struct({column} AS text)")
        ).drop(column)
        packed = (
            LookupTable(name_mapping, ["_spelling"]).attach(keyed).drop("_spelling")
        )
    return packed.selectExpr("line_id", *name_columns, *unpack_exprs).selectExpr(
        *quote_identifiers(lines.columns)
    )


def _pack_columns(
    df: DataFrame, struct_name: str, keys: Sequence[str], code_bits: Mapping[str, int]
) -> tuple[DataFrame, list[str]]:
    """Pack all columns except `keys` into one struct, which a join copies as a single value.

    Columns in `code_bits` are bit-packed into 64-bit words. Also returns the SQL to unpack the struct.
    """
    value_columns = [column for column in df.columns if column not in keys]
    fields = quote_identifiers(
        column for column in value_columns if column not in code_bits
    )
    unpack_exprs = [f"{struct_name}.{column}" for column in fields]
    words: list[list[str]] = []
    bit_offset = _WORD_BITS
    for column in filter(code_bits.__contains__, value_columns):
        if bit_offset + code_bits[column] >= _WORD_BITS:
            words.append([])
            bit_offset = 0
        words[-1].append(f"shiftleft(`{column}`, {bit_offset})")
        mask = 2 ** code_bits[column] - 1
        unpack_exprs.append(
            f"shiftright({struct_name}._word{len(words)}, {bit_offset}) & {mask}L AS `{column}`"
        )
        bit_offset += code_bits[column]
    fields += [
        f"{' | '.join(word)} AS _word{index}"
        for index, word in enumerate(words, start=1)
    ]
    return (
        df.selectExpr(*keys, f"struct({', '.join(fields)}) AS {struct_name}"),
        unpack_exprs,
    )


def _build_customer_product_features(
    history: DataFrame, supply: LookupTable, customer_features: DataFrame | None
) -> DataFrame:
    """Build the features at the customer-product grain."""
    refills = history.filter(HAS_PRODUCT)
    trends = compute_composite_trends(refills, latest_purchase_date(history))
    per_customer = (
        summarize_adherence(refills)
        .join(compute_mean_supply(history), "cust_no")
        .join(
            compute_product_affinity(history).drop(
                "unique_products", "most_purchased_product"
            ),
            "cust_no",
        )
        .join(compute_trend_risk(trends).withColumns(prevailing_trend()), "cust_no")
    )
    if customer_features is not None:
        per_customer = per_customer.join(customer_features, "cust_no", "left")
    per_product = trends.drop("row_count", "trend_label").join(per_customer, "cust_no")
    return supply.attach(per_product, salt_by="cust_no")
