"""Near-duplicate embedding detection using product quantization and exact cosine verification.

Each vector is assigned to one inverted list and probes nearby lists as a query ("seeker" in column
names). Lookup tables give its distance to each encoded list member. That distance is off by at most
the member's quantization error, so the filter has no false negatives; pairs are only missed when a
list is not probed. Candidates are reranked in the same task, so no pairs are shuffled. Identical
vectors are indexed once, and large lists are split into tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from rxcadence.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    padded_matrix,
)
from rxcadence.llm.links import STAR_SCHEMA, DuplicateGroups, links_to_stars
from rxcadence.llm.product_quantizer import ProductQuantizer
from rxcadence.operators.skew import LookupTable
from rxcadence.session import ship_package
from rxcadence.sources.workspace import (
    materialize,
    materialize_with_total,
    materialize_and_cleanup,
)

THRESHOLD = 0.93

_TILE_KEY = ("label", "list_no", "seeker_block", "member_block")
_SAMPLE_ROWS_PER_LIST = 16
_ROWS_PER_ENCODING = 2048
_TILES_PER_TASK = 4
_MIN_BLOCK_ROWS = 128

# Squared-distance tolerance for rounding error in the single-precision lookups.
_LOOKUP_TOLERANCE = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index fitted on up to `sample_rows` vectors, sampled by hashing id and `seed`.

    `recall` is the target for pairs exactly at the threshold. Closer pairs have higher recall, and
    a value of 1 misses none. `n_lists` defaults to a quarter of the square root of the vector
    count, limited by the sample size. A tile has up to `block_rows` rows per side.
    """

    sample_rows: int = 16_384
    n_lists: int | None = None
    subspace_dimensions: int = 8
    recall: float = 0.999
    block_rows: int = 1536
    seed: int = 42


def dedup_embeddings(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return one row per `vec_id` with its `n_links`, `component_id` and `kept` flag.

    Two rows are linked if they have the same `label` and their `embedding` cosine similarity is at
    least `threshold` in double precision. `component_id` is the minimum id in the connected
    component, and that row is the one kept.

    A row has no links if its label or vector is null, or if the vector is zero, empty or contains a
    null or non-finite element. Shorter vectors are zero-padded. Rows with a null id are dropped,
    and duplicate ids resolve to the row with the greatest (label, vector). Other columns are not
    read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold is a cosine, from -1 to 1")

    def dedup() -> DataFrame:
        vectors_df = materialize(_deduplicate_by_id(embeddings))
        duplicates = DuplicateGroups(
            vectors_df, "vec_id", ["label", "vector"], F.col("is_usable")
        )
        quantizer = _fit_quantizer(
            duplicates.distinct, duplicates.n_distinct, threshold, settings
        )
        index_df = materialize(_build_index(duplicates.distinct, quantizer))
        queries, members = _tiles(index_df, settings.block_rows)
        stars_df = queries.cogroup(members).applyInArrow(
            lambda left, right: _link_tile(left, right, quantizer, threshold),
            STAR_SCHEMA,
        )
        return duplicates.with_links(stars_df).selectExpr(
            "vec_id", "n_links", "component_id", "vec_id = component_id AS kept"
        )

    ship_package(embeddings.sparkSession)
    return materialize_and_cleanup(embeddings.sparkSession, dedup)


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity. The NaN check also rejects vectors with null elements,
    # because array_contains returns null for them.
    is_usable = """
        label IS NOT NULL AND NOT array_contains(vector, double('NaN'))
        AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('Infinity'))
    """
    return (
        embeddings.filter("vec_id IS NOT NULL")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(F.struct("label", F.col("embedding").alias("vector"))).alias("row"))
        .select("vec_id", "row.*")
        .withColumn("is_usable", F.expr(f"({is_usable}) IS TRUE"))
    )


def _fit_quantizer(
    distinct_df: DataFrame, n_vectors: int, threshold: float, settings: IndexSettings
) -> ProductQuantizer:
    sample_key = F.pmod(
        F.xxhash64(F.lit(settings.seed), "id"), F.lit(max(n_vectors, 1))
    )
    sample_df = distinct_df.filter(sample_key < 2 * settings.sample_rows).orderBy(
        sample_key, "id"
    )
    vectors = sample_df.limit(settings.sample_rows).select("vector").toArrow()["vector"]
    sample = (
        _normalize_vectors(_rescale_vectors(vectors))
        if len(vectors)
        else np.ones((1, 1))
    )
    n_lists = min(math.isqrt(n_vectors) // 4, len(sample) // _SAMPLE_ROWS_PER_LIST)
    return ProductQuantizer.fit(
        sample,
        settings.n_lists or max(1, n_lists),
        settings.subspace_dimensions,
        _cosine_to_distance(threshold),
        settings.recall,
    )


def _build_index(distinct_df: DataFrame, quantizer: ProductQuantizer) -> DataFrame:
    """Add each vector's inverted list, PQ codes, quantization error and lists to probe.

    A pair only needs to be found from one side, so a vector skips lists numbered below its own.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_ENCODING):
                unit_vectors = _normalize_vectors(
                    _rescale_vectors(batch.slice(start, _ROWS_PER_ENCODING))
                )
                vectors = quantizer.fitted_width(unit_vectors)
                list_ids, codes, errors = quantizer.encode(vectors)
                probe_mask = quantizer.probes(vectors, list_ids)
                probe_mask &= np.arange(probe_mask.shape[1]) >= list_ids[:, None]
                code_offsets = np.arange(len(codes) + 1) * codes.shape[1]
                columns = {
                    "own_list": list_ids,
                    "codes": binary_array(codes.ravel(), code_offsets).cast(
                        pa.binary()
                    ),
                    "error": errors,
                    "probes": list_array(
                        np.nonzero(probe_mask)[1],
                        lengths_to_offsets(probe_mask.sum(axis=1)),
                    ),
                }
                yield pa.record_batch(columns).to_struct_array()

    encode_udf = F.arrow_udf(
        encode, "own_list long, codes binary, error float, probes array<long>"
    )
    return distinct_df.withColumn("entry", encode_udf("vector")).select(
        *distinct_df.columns, "entry.*"
    )


def _tiles(index_df: DataFrame, block_rows: int) -> tuple[GroupedData, GroupedData]:
    """Group each list's queries and members so that every pair falls in exactly one tile.

    Blocks shrink below `block_rows` when a single tile would otherwise dominate a task.
    """
    probes_df = index_df.withColumn("list_no", F.explode("probes")).drop("probes")
    counts = F.count("*").alias("seekers"), F.expr(
        "count_if(list_no = own_list) AS members"
    )
    list_sizes_df, n_pairs = materialize_with_total(
        probes_df.groupBy("label", "list_no").agg(*counts).filter("members > 0"),
        F.expr("double(seekers) * members"),
    )
    n_tiles = _TILES_PER_TASK * int(
        index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    block_size = min(block_rows, max(_MIN_BLOCK_ROWS, math.sqrt(n_pairs / n_tiles)))
    block_counts = {
        f"{side}_blocks": F.ceil(F.col(f"{side}s") / block_size)
        for side in ("seeker", "member")
    }
    joined_df = (
        LookupTable(list_sizes_df, ["label", "list_no"])
        .attach(probes_df, salt_by="id")
        .withColumns(block_counts)
    )

    def group_by_tile(
        df: DataFrame, side: str, other_side: str, *columns: str
    ) -> GroupedData:
        block_expr = f"pmod(xxhash64(id), {side}_blocks) AS {side}_block"
        other_blocks_expr = (
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        common_columns = ("label", "list_no", "id", "copies", "vector")
        replicated_df = df.selectExpr(
            *common_columns, *columns, block_expr, other_blocks_expr
        )
        # Re-alias the columns, since cogroup needs distinct column references on each side.
        return replicated_df.toDF(*replicated_df.columns).groupBy(*_TILE_KEY)

    members = group_by_tile(
        joined_df.filter("list_no = own_list"), "member", "seeker", "codes", "error"
    )
    return group_by_tile(joined_df, "seeker", "member", "own_list"), members


def _link_tile(
    queries: pa.Table, members: pa.Table, quantizer: ProductQuantizer, threshold: float
) -> pa.Table:
    linked = np.zeros((queries.num_rows, members.num_rows), bool)
    if linked.size:
        list_no = members["list_no"][0].as_py()
        vectors = _rescale_vectors(queries["vector"])
        codes = byte_view(members["codes"])[0].reshape(members.num_rows, -1)
        unit_vectors = quantizer.fitted_width(_normalize_vectors(vectors))
        max_sq_distances = (
            np.square(_cosine_to_distance(threshold) + members["error"].to_numpy())
            + _LOOKUP_TOLERANCE
        )
        linked = (
            quantizer.squared_distances(unit_vectors, list_no, codes)
            <= max_sq_distances
        )

        is_cross_list = queries["own_list"].to_numpy() != list_no
        linked &= is_cross_list[:, None] | np.less.outer(
            *(s["id"] for s in (queries, members))
        )
        rows = np.flatnonzero(linked.any(axis=1))
        columns = np.flatnonzero(linked.any(axis=0))
        cosines = _cosine_similarities(
            vectors[rows], _rescale_vectors(members["vector"].take(columns))
        )
        linked[np.ix_(rows, columns)] &= cosines >= threshold
    return links_to_stars(queries, members, linked)


def _cosine_to_distance(threshold: float) -> float:
    """Return the Euclidean distance between unit vectors with cosine similarity `threshold`."""
    return math.sqrt(2 - 2 * threshold)


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, to avoid overflow when squaring."""
    matrix = padded_matrix(vectors, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n_dims = min(left.shape[1], right.shape[1])
    sq_norm_products = np.outer(
        np.square(left).sum(axis=1), np.square(right).sum(axis=1)
    )
    return left[:, :n_dims] @ right[:, :n_dims].T / np.sqrt(sq_norm_products)
