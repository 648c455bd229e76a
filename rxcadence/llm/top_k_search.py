"""Exact top-k inner product search of a set of queries against all vectors.

Both inputs are hash-partitioned into blocks, and each block is indexed once as a cover tree. A task
keeps one query tree in memory and iterates over a band (a group of data trees). The kth-best scores
rise as trees are searched, which tightens pruning, and each band emits at most k matches per query.
The per-band results are then merged into the global top k.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxcadence.llm.arrays import padded_matrix
from rxcadence.llm.cover_tree import BestMatches, CoverTree, DualTreeSearch
from rxcadence.llm.shared_keys import MAX_TASKS, group_round_robin
from rxcadence.session import ship_package

TOP_K = 5
SCALE = 256
BLOCK_ROWS = 32_768
BLOCKS_PER_BAND = 32

# Integers below this magnitude are exactly representable as doubles.
MAX_COMPONENT = 2**53

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embedding(embedding_col: str = "embedding", scale: int = SCALE) -> Column:
    """Quantize each component x to floor(scale * x), or null if non-finite or out of range."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_COMPONENT, F.floor(scaled))

    return F.transform(embedding_col, quantize)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = TOP_K, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer array `vector`. The score is the exact inner product,
    and ties are broken by ascending id. A query never matches the vector with the same id.

    Rows are dropped if the id, the vector or any component is null, or if a component's magnitude
    reaches `MAX_COMPONENT`. Scores are clamped to the range of a long. Shorter vectors are
    zero-padded. Ids are deduplicated by keeping the lexicographically largest vector. The result is
    empty if there are no queries or candidates. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    ship_package(spark)
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    min_bands = math.ceil(spark.sparkContext.defaultParallelism / n_query_blocks)
    n_data_blocks = max(min_bands, math.ceil(vectors.count() / block_rows))
    n_bands = max(min_bands, math.ceil(n_data_blocks / BLOCKS_PER_BAND))

    # A tile is a (query block, band) pair. Its id is query block * n_bands + band.
    n_tiles = n_query_blocks * n_bands
    query_tiles = _build_block_trees(queries, n_query_blocks).selectExpr(
        f"explode(sequence(block * {n_bands}L, (block + 1) * {n_bands}L - 1)) AS tile",
        "false AS is_data",
        "tree",
    )
    data_tiles = _build_block_trees(vectors, n_data_blocks).selectExpr(
        f"explode(sequence(block % {n_bands}L, {n_tiles - 1}L, {n_bands}L)) AS tile",
        "true AS is_data",
        "tree",
    )
    n_tasks = min(n_tiles, MAX_TASKS)
    tiles = (
        query_tiles.unionByName(data_tiles)
        .repartitionById(n_tasks, (F.col("tile") % n_tasks).cast("int"))
        .sortWithinPartitions("tile", "is_data")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiles.mapInArrow(partial(_search_tiles, k=k), _MATCH_SCHEMA)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Search each tile in a partition. Its query tree comes first, unless that block is empty."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, tile_rows in groupby(rows, itemgetter("tile")):
        first_row = next(tile_rows)
        if not first_row["is_data"]:
            top_matches = BestMatches(pickle.loads(first_row["tree"]), k)
            for row in tile_rows:
                DualTreeSearch(top_matches, pickle.loads(row["tree"])).run()
            yield pa.record_batch(
                list(top_matches.found()), names=["query_id", "vec_id", "score"]
            )


def _build_block_trees(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition the rows and build a serialized `tree` for each `block` with valid rows."""
    blocks = (
        rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter("vec_id IS NOT NULL")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    )
    grouped = group_round_robin(blocks, "block", n_blocks)
    return grouped.applyInArrow(_build_tree, "block int, tree binary")


def _build_tree(block: pa.Table) -> pa.Table:
    # Null components are converted to NaN, so they fail the range check.
    points = padded_matrix(block["vector"], np.float64)
    is_valid = block["vector"].is_valid().to_numpy() & (
        np.abs(points) < MAX_COMPONENT
    ).all(axis=1)
    ids, points = _deduplicate_by_id(
        block["vec_id"].to_numpy()[is_valid], points[is_valid].astype(np.int64)
    )
    trees = [pickle.dumps(CoverTree.build(ids, points))] if len(ids) else []
    return pa.table(
        {"block": block["block"][: len(trees)], "tree": pa.array(trees, pa.binary())}
    )


def _deduplicate_by_id(
    ids: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if len(np.unique(ids)) == len(ids):
        return ids, points
    descending_order = np.lexsort(points.T[::-1])[::-1]
    ids, first_indices = np.unique(ids[descending_order], return_index=True)
    return ids, points[descending_order[first_indices]]
