"""Find which hashed keys in each block of texts occur more than once across the corpus.

There are far too many keys (e.g. shingles) to shuffle one row per key. Instead, each block
pre-aggregates its counts and sends one packed record (a cell) to each shard of the key space, at
about five bytes per key. Shards sum the counts and return statistics only for duplicate keys. Even
a hot key costs just one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from rxcadence.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    run_offsets,
    hash_uint64,
)
from rxcadence.session import ship_package

MAX_BLOCK_BYTES_SETTING = "spark.rxcadence.maxBlockBytes"
DEFAULT_MAX_BLOCK_BYTES = 32 * 2**20
BLOCK_BYTES = 4 * 2**20
PARTS_PER_TASK = 4
MAX_TASKS = 100_000

# Bytes of text needed for the key payload to outweigh the per-record shuffle overhead.
_BYTES_PER_SHUFFLE_RECORD = 256

# The shard ID, a 32-bit fingerprint and an 8-bit row tag are packed into one 64-bit sort key.
_TAG_BITS = 8
_MAX_SHARDS = 2**24

_COUNTS_SCHEMA = (
    "shard long, block long, fingerprints binary, counts binary, tags binary"
)
_KEY_STATS_SCHEMA = (
    "shard int, block long, fingerprints binary, counts binary, homes binary"
)


class KeyedBlock(Protocol):
    """A block's 64-bit `keys` and the source row index of each key."""

    keys: np.ndarray
    rows: np.ndarray


class KeyStats(NamedTuple):
    """The corpus-wide count and home of each key in a block. Unique keys have a home of -1.

    A home identifies the first row of the first block containing the key, so the keys of a repeated
    passage usually share a home wherever they occur. Rare fingerprint collisions merge two keys
    and inflate their counts, but equal keys always get the same statistics.
    """

    counts: np.ndarray
    homes: np.ndarray


def part_count(spark: SparkSession, total_size: int, part_size: int) -> int:
    """Return the partition count for `total_size`, at least `spark.sql.shuffle.partitions`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / part_size),
    )


def block_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of blocks for `total_bytes` of text. The count does not affect results.

    n blocks shuffle n * n records. To amortize per-record overhead on a large corpus, the block
    size grows with the square root of the corpus size, up to the session's per-task limit.
    """
    max_bytes = int(
        spark.conf.get(MAX_BLOCK_BYTES_SETTING, str(DEFAULT_MAX_BLOCK_BYTES))
    )
    target_bytes = max(BLOCK_BYTES, math.isqrt(total_bytes * _BYTES_PER_SHUFFLE_RECORD))
    return part_count(spark, total_bytes, min(target_bytes, max_bytes))


def group_round_robin(df: DataFrame, id_col: str, n_groups: int) -> GroupedData:
    """Group by an ID below `n_groups`, assigning groups to tasks round-robin instead of by hash.

    A task holds one group in memory at a time, so past `MAX_TASKS` it just processes more groups.
    """
    n_tasks = part_count(
        df.sparkSession, min(n_groups, MAX_TASKS * PARTS_PER_TASK), PARTS_PER_TASK
    )
    return (
        df.withColumn(id_col, F.col(id_col).cast("int"))
        .repartitionById(n_tasks, id_col)
        .groupBy(id_col)
    )


def apply_with_shared_keys[Block: KeyedBlock](
    df: DataFrame,
    row_hash: Column,
    n_blocks: int,
    read_block: Callable[[pa.Table], Block],
    process_block: Callable[[Block, KeyStats], pa.Table],
    schema: str,
) -> DataFrame:
    """Partition `df` by `row_hash` and apply `process_block` to each block and its key statistics.

    The input is shuffled once and read twice. `read_block` must not depend on row order.
    """
    ship_package(df.sparkSession)
    n_shards = min(n_blocks, _MAX_SHARDS)

    def count_keys(table: pa.Table) -> pa.Table:
        return _count_block_keys(read_block(table), table["block"][0].as_py(), n_shards)

    def process_with_stats(table: pa.Table, stats: pa.Table) -> pa.Table:
        block = read_block(table)
        return process_block(
            block, _lookup_key_stats(_key_slots(block.keys, n_shards), stats)
        )

    block_df = df.withColumn("block", F.pmod(row_hash, F.lit(n_blocks)))
    blocks = group_round_robin(block_df, "block", n_blocks)
    shards = group_round_robin(
        blocks.applyInArrow(count_keys, _COUNTS_SCHEMA), "shard", n_shards
    )
    stats = group_round_robin(
        shards.applyInArrow(_aggregate_shard_counts, _KEY_STATS_SCHEMA),
        "block",
        n_blocks,
    )
    return blocks.cogroup(stats).applyInArrow(process_with_stats, schema)


def _key_slots(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each key's shard ID (high 32 bits) and fingerprint (low 32 bits) into one integer."""
    hashes = hash_uint64(keys)
    return ((hashes >> 32) * n_shards >> 32) << 32 | hashes & 0xFFFFFFFF


def _count_block_keys(block: KeyedBlock, block_id: int, n_shards: int) -> pa.Table:
    tagged = np.sort(
        _key_slots(block.keys, n_shards) << _TAG_BITS | block.rows.astype(np.uint8)
    )
    runs = run_offsets(tagged >> _TAG_BITS)
    distinct = tagged[runs[:-1]]
    shard_ids = (distinct >> (32 + _TAG_BITS)).astype(np.int64)
    shard_offsets = run_offsets(shard_ids)
    return pa.table(
        {
            "shard": shard_ids[shard_offsets[:-1]],
            "block": np.full(len(shard_offsets) - 1, block_id),
            "fingerprints": _pack_values(
                (distinct >> _TAG_BITS).astype(np.uint32), shard_offsets
            ),
            "counts": _pack_values(np.diff(runs).astype(np.uint32), shard_offsets),
            "tags": _pack_values(distinct.astype(np.uint8), shard_offsets),
        }
    )


def _aggregate_shard_counts(cells: pa.Table) -> pa.Table:
    tags, offsets = byte_view(cells["tags"])
    fingerprints = _unpack_values(cells["fingerprints"], np.uint32)
    source_ids = (
        np.repeat(cells["block"].to_numpy() << _TAG_BITS, np.diff(offsets)) | tags
    )

    sorted_entries = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    order = sorted_entries & (2**31 - 1)
    runs = run_offsets(sorted_entries >> 31)
    partial_counts = _unpack_values(cells["counts"], np.uint32)[order]
    counts = np.add.reduceat(partial_counts, runs[:-1], dtype=np.int64).clip(
        max=2**32 - 1
    )
    homes = np.minimum.reduceat(source_ids[order], runs[:-1])
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(np.arange(len(counts)), np.diff(runs))

    is_duplicate = counts[group_ids] > 1
    duplicate_groups = group_ids[is_duplicate]
    bounds = lengths_to_offsets(is_duplicate)[offsets]
    stats = {
        "shard": cells["shard"],
        "block": cells["block"],
        "fingerprints": _pack_values(fingerprints[is_duplicate], bounds),
        "counts": _pack_values(counts[duplicate_groups].astype(np.uint32), bounds),
        "homes": _pack_values(homes[duplicate_groups], bounds),
    }
    return pa.table(stats).filter(np.diff(bounds) > 0)


def _lookup_key_stats(slots: np.ndarray, stats: pa.Table) -> KeyStats:
    fingerprints, offsets = byte_view(stats["fingerprints"])
    shard_ids = np.repeat(
        stats["shard"].to_numpy().astype(np.uint64), np.diff(offsets) // 4
    )
    duplicate_slots = pa.array(shard_ids << 32 | fingerprints.view(np.uint32))
    indices = (
        pc.index_in(slots, duplicate_slots).fill_null(len(duplicate_slots)).to_numpy()
    )
    counts = np.append(_unpack_values(stats["counts"], np.uint32), 1)
    return KeyStats(
        counts[indices],
        np.append(_unpack_values(stats["homes"], np.int64), -1)[indices],
    )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(values, offsets * values.itemsize).cast(pa.binary())


def _unpack_values(cells: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return byte_view(cells)[0].view(dtype)
