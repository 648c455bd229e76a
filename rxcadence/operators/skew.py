"""Join strategies that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from rxcadence.columns import quote_identifiers
from rxcadence.sources.workspace import materialize_with_total

SLICE_ROWS_SETTING = "spark.rxcadence.minSliceRows"
BROADCAST_BYTES_SETTING = "spark.rxcadence.maxBroadcastBytes"
DEFAULT_SLICE_ROWS = 20_000
DEFAULT_BROADCAST_BYTES = 128 * 2**20

MAX_SKEWED_KEYS = 50_000
STREAM_SLICES = 32
# Number of wide rows that one task can sort in memory.
ROWS_PER_PARTITION = 200_000

# Per-row overhead in a broadcast hash table, excluding the columns and a second copy of the key.
_HASH_ENTRY_BYTES = 48


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame | None:
    """Return each skewed `_key` with its `_slices` count and `extra_aggs`, or None if there is no skew.

    The slice size grows with the data, so there are at most `MAX_SKEWED_KEYS` skewed keys and the
    result is safe to broadcast. Any key not listed fits in a single slice.
    """
    spark = rows.sparkSession
    min_slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    top_keys = (
        rows.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"), *extra_aggs)
        .filter(f"_rows > {min_slice_rows}")
        .orderBy(F.desc("_rows"))
        .limit(MAX_SKEWED_KEYS)
        .toArrow()
    )
    if not top_keys.num_rows:
        return None
    rows_per_slice = max(
        min_slice_rows, pc.sum(top_keys["_rows"]).as_py() // MAX_SKEWED_KEYS
    )
    slice_exprs = {
        "_key": F.struct(*keys),
        "_slices": F.expr(f"ceil(_rows / {rows_per_slice})"),
    }
    return spark.createDataFrame(top_keys).withColumns(slice_exprs).drop("_rows", *keys)


def with_slice_counts(
    rows: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Left-join the output of `find_skewed_keys` to `rows`. `_slices` is null for non-skewed keys."""
    keyed = rows.withColumn("_key", F.struct(*keys))
    return keyed.join(F.broadcast(skewed_keys), "_key", "left").drop("_key")


def broadcast_left_join(
    rows: DataFrame, small_table: DataFrame, join_key: str
) -> DataFrame:
    """Broadcast and left-join `small_table`. `join_key` is a struct of the same type on both sides.

    A broadcast table with a non-numeric key allocates a whole memory page of up to 64 MB, even
    for one row. To avoid this, join on the key's hash and then compare the full key.
    """
    left_key = F.col(join_key)
    right_key = F.col("_other_key")
    # Use between() because Spark would add an equality comparison back into the hash table's key.
    join_condition = (F.xxhash64(left_key) == F.xxhash64(right_key)) & left_key.between(
        right_key, right_key
    )
    broadcast_table = F.broadcast(small_table.withColumnRenamed(join_key, "_other_key"))
    return rows.join(broadcast_table, join_condition, "left").drop("_other_key")


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for this table's next join, where both sides grow with the input.

    Spark would decide by stored or shuffled size, a fraction of the memory a broadcast needs.
    """
    return table.hint("merge")


class LookupTable:
    """A lookup table for joins to large DataFrames. Its size is estimated as it is materialized.

    Tables within the broadcast limit are broadcast to avoid a shuffle. Otherwise, skewed keys are salted.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        entry_bytes = (
            _estimate_row_bytes(table)
            + _estimate_row_bytes(table.select(*keys))
            + _HASH_ENTRY_BYTES
        )
        self.table, bytes_in_memory = materialize_with_total(table, entry_bytes)
        self.keys = list(keys)
        self.is_small = bytes_in_memory <= get_broadcast_limit(table.sparkSession)

    def attach(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        columns: Sequence[str] | None = None,
        rename: dict[str, str] | None = None,
        also_on: Sequence[str] = (),
        salt_by: str = "line_id",
    ) -> DataFrame:
        """Join the lookup table to `rows`; `how` is inner, left, left_semi or left_anti.

        `columns` selects the lookup columns to include, and `rename` maps keys or columns to
        their output names. `also_on` adds join keys. `salt_by` names a column of `rows` that
        varies within a skewed key.
        """
        table, join_keys = self.table, [*self.keys, *also_on]
        if columns is not None:
            table = table.select(*join_keys, *columns)
        if rename:
            table, join_keys = table.withColumnsRenamed(rename), [
                rename.get(key, key) for key in join_keys
            ]
        if self.is_small:
            return rows.join(F.broadcast(table), join_keys, how)
        return salted_join(rows, table, join_keys, how, salt_by=salt_by)


def get_partition_count(spark: SparkSession, rows: int) -> int:
    """Return the partition count for `rows` wide rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / ROWS_PER_PARTITION / cores))


class CoPartitioner:
    """Co-partition tables so that joins whose keys include `_part` need no further shuffle.

    Rows are partitioned by the first of the `keys`. Skewed groups are partitioned by all the
    `keys` instead, and keys that are still skewed are also salted by `salt_by`.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_by: str):
        self.keys, self._salt_by = list(keys), salt_by
        self.count = get_partition_count(rows.sparkSession, rows.count())
        self._heavy_groups = find_skewed_keys(rows, keys[:1])
        self._heavy_keys = None
        if self._heavy_groups is not None:
            annotated = with_slice_counts(rows, keys[:1], self._heavy_groups)
            self._heavy_keys = find_skewed_keys(
                annotated.filter("_slices IS NOT NULL"), keys
            )

    def of_rows(self, rows: DataFrame) -> DataFrame:
        """Add `_part` and repartition by it. `rows` must contain the key and `salt_by` columns."""
        salt = F.pmod(F.xxhash64(self._salt_by), F.col("_salts"))
        return self._dealt(rows, salt)

    def of_table(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a lookup table to every `_part` that holds rows with its keys."""
        return self._dealt(table, F.expr("explode(sequence(0L, _salts - 1))"))

    def _dealt(self, rows: DataFrame, salt: Column) -> DataFrame:
        annotated = rows
        key_hash = F.hash(self.keys[0])
        num_salts = F.lit(1)
        if self._heavy_groups is not None:
            annotated = with_slice_counts(annotated, self.keys[:1], self._heavy_groups)
            annotated = annotated.withColumnRenamed("_slices", "_group_slices")
            key_hash = F.nvl2("_group_slices", F.hash(*self.keys), key_hash)
        if self._heavy_keys is not None:
            annotated = with_slice_counts(annotated, self.keys, self._heavy_keys)
            # A key's salts map to consecutive partitions. Cap them so no partition is used twice.
            num_salts = F.expr(f"least(coalesce(_slices, 1L), {self.count})")
        salted = annotated.withColumn("_salts", num_salts).withColumn("_salt", salt)
        partition_id = F.pmod(key_hash + F.col("_salt"), F.lit(self.count)).cast("int")
        # Keep `_part` non-nullable, or joins would push a null check on its expression down to the scan.
        assigned = salted.select(
            *quote_identifiers(rows.columns), F.zeroifnull(partition_id).alias("_part")
        )
        return assigned.repartitionById(self.count, "_part")


def _estimate_row_bytes(table: DataFrame) -> Column:
    size_exprs = [f"{8 * (len(table.columns) + 1)}L"] + [
        f"zeroifnull(octet_length(string(`{field.name}`)))"
        for field in table.schema
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType))
    ]
    return F.expr(" + ".join(size_exprs))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    *,
    salt_by: str,
) -> DataFrame:
    """Join `rows` to `table`, salting skewed keys by `salt_by` to spread them across tasks.

    Counting the keys requires an extra scan of `rows`. See `LookupTable.attach` for `how`.
    """
    if rows.isStreaming:
        # Skew cannot be detected in advance on a stream, so salt every key.
        rows, table = (
            df.withColumn("_slices", F.lit(STREAM_SLICES)) for df in (rows, table)
        )
    elif (skewed_keys := find_skewed_keys(rows, join_keys)) is not None:
        rows, table = (
            df.withColumn("_key", F.struct(*join_keys)).join(
                F.broadcast(skewed_keys), "_key", "left"
            )
            for df in (rows, table)
        )
    else:
        return rows.join(table, join_keys, how)
    num_salts = F.expr("coalesce(_slices, 1L)")
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_key", "_slices")
        .join(replicated.drop("_key", "_slices"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
