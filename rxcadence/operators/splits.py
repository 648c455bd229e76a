"""Deterministic random samples, splits and folds with exact sizes.

Keys are ordered by a seeded hash and divided in that order. The result depends only on the set of
keys and the seed, not on the input's order or partitioning. A split is a column expression, so it
can be applied to any table that has the key without a join.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.columns import LABEL
from rxcadence.operators.ordering import with_position

SEED = 42
SPLITS = ("train", "validation", "test")

_HASH_BITS = 64
BUCKET_BITS = 16


class HashSampler:
    """Sample rows by the lowest hashes of a unique `key`, without a full sort or shuffle.

    Hashes are bucketed by their leading bits and counted. The bucket containing the cutoff is
    subdivided by the next bits until it is small enough to sort.
    """

    def __init__(self, rows: DataFrame, key: str, salt: int | str):
        self._lot = F.xxhash64(F.lit(salt), key)
        self._lots = rows.select(self._lot.alias("lot"))
        self._buckets = _count_buckets(self._lots, _HASH_BITS - BUCKET_BITS)
        self.size = int(self._buckets[1].sum())

    def among_first(self, count: int) -> Column:
        """Return a predicate matching the rows with the `count` lowest key hashes."""
        if not 0 < count < self.size:
            return F.lit(count > 0)
        hashes = self._lots
        for shift in range(_HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            buckets, sizes = (
                self._buckets if hashes is self._lots else _count_buckets(hashes, shift)
            )
            bucket_index = np.searchsorted(sizes.cumsum(), count)
            hashes = hashes.filter(
                f"shiftright(lot, {shift}) = {buckets[bucket_index]}"
            )
            count -= int(sizes[:bucket_index].sum())
            if sizes[bucket_index] <= 2**BUCKET_BITS:
                break
        return self._lot <= hashes.orderBy("lot").offset(count - 1).first().lot


def assign_customer_split(
    customers: DataFrame,
    train_fraction: float = 0.7,
    val_fraction: float = 0.2,
    seed: int = SEED,
) -> Column:
    """Return an expression assigning each `cust_no` to a split.

    Expects one row per customer. Train and validation sizes round down; test gets the remainder.
    """
    sampler = HashSampler(customers, "cust_no", seed)
    return _assign_split(
        sampler, int(train_fraction * sampler.size), int(val_fraction * sampler.size)
    )


def assign_row_split(
    rows: DataFrame, key: str, holdout_fraction: float = 0.4, seed: int = SEED
) -> Column:
    """Return an expression assigning each row to a split by its unique `key`.

    The holdout is halved into validation and test. The holdout and test sizes round up.
    """
    sampler = HashSampler(rows, key, seed)
    holdout_size = _ceil_share(holdout_fraction, sampler.size)
    return _assign_split(sampler, sampler.size - holdout_size, holdout_size // 2)


def is_sampled_customer(
    customers: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> Column:
    """Return a predicate that samples `fraction` of the customers, independently of the split."""
    sampler = HashSampler(customers, "cust_no", f"sample {seed}")
    return sampler.among_first(_ceil_share(fraction, sampler.size))


def with_stratified_fold(
    customers: DataFrame, num_folds: int = 3, label_col: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Assign customers to folds round-robin, stratified by label.

    Fold sizes differ by at most one, both overall and per label.
    """
    hashed = customers.withColumn("_lot", F.xxhash64(F.lit(f"fold {seed}"), "cust_no"))
    return with_position(hashed, [label_col, "_lot"]).selectExpr(
        *customers.columns, f"int((position - 1) % {num_folds:d}) AS fold"
    )


def summarize_split_balance(customers: DataFrame) -> DataFrame:
    """Summarize the size and class balance of all three splits.

    `customers` must have the `split`, `line_count` and label columns.
    """

    def summary_sql(split: str) -> str:
        def sum_sql(expr: str) -> str:
            return f"zeroifnull(sum({expr}) FILTER (WHERE split = '{split}'))"

        return (
            f"struct('{split}' AS split, {sum_sql('1')} AS customers,"
            f" {sum_sql('line_count')} AS line_count,"
            f" {sum_sql(f'line_count * {LABEL}')} AS active_lines,"
            f" {sum_sql(f'line_count * (1 - {LABEL})')} AS other_lines)"
        )

    summaries = customers.selectExpr(
        f"array({', '.join(map(summary_sql, SPLITS))}) AS splits"
    )
    return summaries.selectExpr("inline(splits)")


def _count_buckets(hashes: DataFrame, shift: int) -> tuple[np.ndarray, np.ndarray]:
    sizes = hashes.groupBy(F.shiftright("lot", shift).alias("bucket")).count()
    return tuple(
        column.to_numpy() for column in sizes.toArrow().sort_by("bucket").columns
    )


def _assign_split(
    sampler: HashSampler, train_size: int, validation_size: int
) -> Column:
    return (
        F.when(sampler.among_first(train_size), "train")
        .when(sampler.among_first(train_size + validation_size), "validation")
        .otherwise("test")
    )


def _ceil_share(fraction: float, size: int) -> int:
    return math.ceil(Fraction(str(fraction)) * size)
