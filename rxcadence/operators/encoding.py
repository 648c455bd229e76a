"""Encode categorical values as integer codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rxcadence.columns import (
    ERROR_PREFIX,
    column_array_sql,
    quote_identifiers,
    string_array_sql,
)
from rxcadence.functions.names import UNKNOWN
from rxcadence.operators.features import get_columns_of_type
from rxcadence.operators.ordering import with_group_position
from rxcadence.operators.skew import LookupTable, get_broadcast_limit
from rxcadence.sources.outputs import OutputFolder
from rxcadence.sources.tables import create_small_df
from rxcadence.sources.workspace import materialize

# Per-entry memory overhead of an in-memory vocabulary, excluding the string contents.
_BYTES_PER_VOCABULARY_ENTRY = 128

_Vocabularies = Mapping[str, Mapping[str, int]]


def get_category_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns except the complaint columns."""
    string_cols = get_columns_of_type(df, StringType)
    return [name for name in string_cols if not name.startswith(ERROR_PREFIX)]


def get_distinct_category_values(
    df: DataFrame, columns: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the distinct (`column_name`, `value`) pairs in one scan. Nulls become "Unknown".

    `aggs` are optional aggregates over the rows in which each value occurs.
    """
    exploded_df = df.selectExpr(
        "*", f"posexplode({column_array_sql(columns, 'string')}) AS (_place, _cell)"
    )
    group_cols = ("_place", F.expr(f"coalesce(_cell, '{UNKNOWN}') AS value"))
    values_df = (
        exploded_df.groupBy(*group_cols).agg(*aggs)
        if aggs
        else exploded_df.select(*group_cols).distinct()
    )
    return values_df.selectExpr(
        f"{string_array_sql(columns)}[_place] AS column_name", "*"
    ).drop("_place")


def estimate_vocabulary_sizes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and approximate distinct count (about 1% error).

    Each task builds one fixed-size HyperLogLog sketch per column, so no raw values are shuffled.
    """
    sketch_exprs = (
        f"struct('{name}' AS column_name, count(*) - count(`{name}`) AS nulls,"
        f" hll_sketch_agg(xxhash64(coalesce(`{name}`, '{UNKNOWN}')), 14) AS sketch)"
        for name in columns
    )
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .selectExpr("inline(sketches)")
        .unionByName(
            _create_column_names_df(df.sparkSession, columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.expr("zeroifnull(sum(nulls)) AS null_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_values"),
        )
    )


class CategoryCodes:
    """An ordinal encoder backed by a saved table of `column_name`, `value` and `code`.

    Each column's values are numbered from 0 in code-point order. Nulls are treated as "Unknown".
    """

    def __init__(self, table: DataFrame, columns: Sequence[str]):
        self.table = table
        self.columns = list(columns)

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], output: OutputFolder
    ) -> CategoryCodes:
        """Fit codes for all `columns` in one scan and save them to `output`."""
        return cls.from_values(
            get_distinct_category_values(df, columns), columns, output
        )

    @classmethod
    def from_values(
        cls, values_df: DataFrame, columns: Sequence[str], output: OutputFolder
    ) -> CategoryCodes:
        """Fit and save codes from a table in the format of `get_distinct_category_values`."""
        codes_df = with_group_position(
            values_df, ["column_name"], ["value"]
        ).selectExpr("column_name", "value", "position - 1 AS code")
        output.write_table(
            "category_columns",
            _create_column_names_df(output.spark, columns).coalesce(1),
        )
        return cls(output.write_table("category_codes", codes_df), columns)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryCodes:
        """Load the codes that `fit` saved in the output folder `path`."""
        output = OutputFolder(spark, path)
        columns = [
            row.column_name for row in output.read_table("category_columns").collect()
        ]
        return cls(output.read_table("category_codes"), columns)

    def with_spellings(self, spellings_df: DataFrame) -> CategoryCodes:
        """Return an encoder that maps each raw `spelling` to the code of its `column_name` and `value`."""
        joined_df = spellings_df.join(self.table, ["column_name", "value"])
        codes_df = materialize(
            joined_df.selectExpr("column_name", "spelling AS value", "code")
        )
        return CategoryCodes(codes_df, self.columns)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the out-of-vocabulary values in `df`, each with its `row_count`."""
        fitted_cols = [name for name in df.columns if name in self.columns]
        values_df = get_distinct_category_values(
            df, fitted_cols, F.count("*").alias("row_count")
        )
        return values_df.join(self.table, ["column_name", "value"], "left_anti")

    def apply(
        self, df: DataFrame, strict: bool = False, salt_by: str = "line_id"
    ) -> DataFrame:
        """Replace the fitted columns of `df` with their codes, leaving other columns unchanged.

        Unseen values get the column's fallback code, which equals its vocabulary size. With
        `strict`, they fail the job instead.

        One join per column would copy each wide row dozens of times, so the columns are encoded
        together in Arrow batches. Only vocabularies that exceed the broadcast limit are joined.
        """
        input_cols = df.columns
        fitted_cols = [name for name in input_cols if name in self.columns]
        fallbacks = {
            name: None if strict else self._spare_code(name) for name in fitted_cols
        }
        small_vocabs = {
            name: codes
            for name, codes in self._small_vocabularies.items()
            if name in fitted_cols
        }
        if small_vocabs:
            string_cols = (
                F.expr(f"string({name})") for name in quote_identifiers(small_vocabs)
            )
            df = df.withColumn(
                "_codes", _make_batch_encoder(small_vocabs, fallbacks)(*string_cols)
            )

        encoded_exprs = {}
        for name in fitted_cols:
            value_sql = f"coalesce(string(`{name}`), '{UNKNOWN}')"
            code_sql = f"_codes.`{name}`"
            if name not in small_vocabs:
                code_sql = f"`_code_{name}`"
                vocab_df = self.table.filter(F.col("column_name") == name)
                lookup = LookupTable(
                    vocab_df.selectExpr("value AS _text", f"code AS {code_sql}"),
                    ["_text"],
                )
                keyed_df = df.withColumn("_text", F.expr(value_sql))
                df = lookup.attach(keyed_df, "left", salt_by=salt_by)
                code_sql = (
                    code_sql if strict else f"coalesce({code_sql}, {fallbacks[name]})"
                )
            if strict:
                code_sql = f"coalesce({code_sql}, raise_error(concat('unseen value in {name}: ', {value_sql})))"
            encoded_exprs[name] = f"{code_sql} AS `{name}`"
        return df.selectExpr(
            *(encoded_exprs.get(name, f"`{name}`") for name in input_cols)
        )

    def bits(self) -> dict[str, int]:
        """Return the bit width of each column's codes, including its fallback code."""
        return {name: self._spare_code(name).bit_length() for name in self.columns}

    def _spare_code(self, name: str) -> int:
        return self._sizes[name].spare_code if name in self._sizes else 0

    @cached_property
    def _sizes(self) -> dict[str, Row]:
        """The fallback code (`spare_code`) and estimated memory (`bytes`) of each non-empty vocabulary."""
        sizes_df = self.table.groupBy("column_name").agg(
            F.expr("max(code) + 1 AS spare_code"),
            F.expr(
                f"sum(octet_length(value) + {_BYTES_PER_VOCABULARY_ENTRY}) AS bytes"
            ),
        )
        return {size.column_name: size for size in sizes_df.collect()}

    @cached_property
    def _small_vocabularies(self) -> _Vocabularies:
        """The smallest vocabularies whose combined size fits within the broadcast limit."""
        vocabs = {name: {} for name in self.columns}
        remaining_bytes = get_broadcast_limit(self.table.sparkSession)
        for size in sorted(
            self._sizes.values(), key=lambda size: (size.bytes, size.column_name)
        ):
            remaining_bytes -= size.bytes
            if remaining_bytes < 0:
                del vocabs[size.column_name]
        small_vocabs_df = self.table.filter(
            f"array_contains({string_array_sql(vocabs)}, column_name)"
        )
        entries = (
            small_vocabs_df.select("column_name", "value", "code").toArrow().to_pydict()
        )
        for name, value, code in zip(*entries.values()):
            vocabs[name][value] = code
        return vocabs


def _make_batch_encoder(vocabs: _Vocabularies, fallbacks: Mapping[str, int | None]):
    """Build an Arrow UDF that maps one string column per vocabulary to a struct of codes."""

    def encode_column(name: str, values: pa.Array) -> pa.Array:
        dict_array = values.fill_null(UNKNOWN).dictionary_encode()
        distinct_values = dict_array.dictionary.to_numpy(zero_copy_only=False)
        codes = [vocabs[name].get(value, fallbacks[name]) for value in distinct_values]
        return pa.array(codes, pa.int64()).take(dict_array.indices)

    def encode_batch(*columns: pa.Array) -> pa.Array:
        names = list(vocabs)
        return pa.StructArray.from_arrays(
            list(map(encode_column, names, columns)), names
        )

    return F.arrow_udf(
        encode_batch, ", ".join(f"{name} bigint" for name in quote_identifiers(vocabs))
    )


def _create_column_names_df(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return create_small_df(spark, zip(columns), "column_name string")
