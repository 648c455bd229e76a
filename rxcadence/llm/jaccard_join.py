"""An exact Jaccard self-join on word shingles, as a blocked product of the incidence matrix.

With a row per document and a column per shingle, the matrix times its transpose gives all pairwise
overlaps. Two filters based on row size narrow down which blocks of that product can contain a link:

1. Overlap filter: a shingle unique to one document contributes to no overlap. A row of size n needs
   an overlap of at least threshold * n, so it is pruned if it has fewer shared shingles.
2. Prefix filter: linked rows must share one of their rarest shingles, those left after excluding
   the threshold * n - 1 most frequent. A row is only compared within those shingles' buckets (the
   `home` column), so a widely quoted passage generates no candidate pairs.

Identical rows are processed once. Large buckets are split into blocks, and a tile multiplies two
blocks. The first round compares the first block with all blocks. In a large near-duplicate cluster
this connects almost every row, and tiles among connected rows are then skipped, so the work stays
linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rxcadence.llm.arrays import (
    byte_view,
    list_view,
    lengths_to_offsets,
    iter_sorted_groups,
    segment_sums,
)
from rxcadence.llm.links import (
    STAR_SCHEMA,
    DuplicateGroups,
    connected_components,
    links_to_stars,
)
from rxcadence.llm.shared_keys import KeyStats, apply_with_shared_keys, block_count
from rxcadence.llm.shingles import ShingleSets, overlap_counts, shingle_sets
from rxcadence.llm.texts import utf8_bytes
from rxcadence.operators.skew import LookupTable, salted_join
from rxcadence.sources.workspace import (
    materialize,
    materialize_with_total,
    materialize_and_cleanup,
)

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.75
BLOCK_ROWS = 512

# When sizing blocks, a document counts as one row per this many shingles.
_SHINGLES_PER_BLOCK_ROW = 1024
# The first round shuffles each row about twice regardless of block size, so blocks can be smaller.
_FIRST_ROUND_FRACTION = 1 / 8

_ROW_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingles binary, homes array<long>"
)
_TILE_KEY = ("home", "first_block", "second_block")


def jaccard_join(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    count_links: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per `doc_id` with its `n_shingles` and `component_id`.

    Text is split on ASCII whitespace, and A-Z is lowercased. Two documents are linked if their
    shingle sets have a Jaccard similarity of at least `threshold`, using integer arithmetic.
    `component_id` is the minimum id in the connected component. Shingles are compared by 64-bit
    hash. `count_links` adds each document's `n_links`, which requires computing every tile.
    `block_rows` does not affect the result.

    Text shorter than one shingle produces a single shingle. Null or blank text has no shingles and
    no links. Rows with a null id are dropped. Rows with the same id form one document with the
    union of their shingles. Other columns are not read.
    """
    if not 0 < threshold <= 1 or words_per_shingle < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    spark = documents.sparkSession
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts_df = documents.select(
        F.col("doc_id").cast("long"), utf8_bytes().alias("text")
    )
    texts_df = texts_df.filter("doc_id IS NOT NULL")

    def join() -> DataFrame:
        total_bytes = texts_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0]
        rows = materialize(
            apply_with_shared_keys(
                texts_df,
                F.xxhash64("doc_id"),
                block_count(spark, total_bytes),
                partial(shingle_sets, words_per_shingle=words_per_shingle),
                partial(_build_candidate_rows, threshold=threshold_ratio),
                _ROW_SCHEMA,
            )
        )
        is_candidate = F.col("digest").isNotNull()
        duplicates = DuplicateGroups(
            rows, "doc_id", ["digest"], is_candidate, carried=["n_shingles", "homes"]
        )
        components_df = duplicates.with_links(
            _find_similarity_stars(
                duplicates.distinct, rows, threshold_ratio, count_links, block_rows
            )
        )
        return components_df.select(
            "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
        )

    return materialize_and_cleanup(spark, join)


def _build_candidate_rows(
    sets: ShingleSets, key_stats: KeyStats, threshold: Fraction
) -> pa.Table:
    """Return each row's size, plus a digest, shared shingles and buckets for candidate rows."""
    sizes = np.bincount(sets.rows, minlength=len(sets.doc_ids))
    offsets = lengths_to_offsets(sizes)
    is_shared = key_stats.counts > 1
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = segment_sums(is_shared, offsets) - min_overlap + 1
    digests, shingles, buckets = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero((sizes > 0) & (prefix_lengths > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        shared = offsets[row] + np.flatnonzero(is_shared[row_slice])
        prefix = shared[
            np.argsort(key_stats.counts[shared], kind="stable")[: prefix_lengths[row]]
        ]
        digests[row] = xxh3_128_digest(sets.keys[row_slice])
        shingles[row] = sets.keys[shared].tobytes()
        buckets[row] = np.unique(key_stats.homes[prefix])
    return pa.table(
        {
            "doc_id": sets.doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shingles, pa.binary()),
            "homes": pa.array(buckets, pa.list_(pa.int64())),
        }
    )


def _find_similarity_stars(
    distinct_df: DataFrame,
    rows: DataFrame,
    threshold: Fraction,
    count_links: bool,
    block_rows: int,
) -> DataFrame:
    """Compare each bucket's first block with all its rows, then process the remaining tiles."""
    shingles_df = rows.selectExpr("doc_id AS id", "shingles").dropna()
    multiply = partial(_multiply_tiles, threshold=threshold, only_once=count_links)

    def compute_stars(tiles_df: DataFrame) -> DataFrame:
        # Use a sort-merge join because both sides grow with the corpus. Salt it because a
        # first-block row appears in every tile of its bucket.
        joined_df = salted_join(
            tiles_df, shingles_df.hint("merge"), ["id"], salt_by="second_block"
        )
        return (
            joined_df.repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(multiply, STAR_SCHEMA)
        )

    entries_df = _assign_bucket_blocks(distinct_df, block_rows * _FIRST_ROUND_FRACTION)
    entries_df, n_pending = materialize_with_total(entries_df, F.expr("int(block > 0)"))
    stars_df = compute_stars(_tiles(entries_df, n_leading=F.lit(1)))
    if not n_pending:
        return stars_df
    stars_df = materialize(stars_df)
    components_df = None if count_links else connected_components(stars_df)
    tiles_df = _remaining_tiles(
        entries_df.filter("block > 0"), components_df, block_rows
    )
    tiles_df, n_remaining = materialize_with_total(tiles_df)
    return stars_df.union(compute_stars(tiles_df)) if n_remaining else stars_df


def _assign_bucket_blocks(distinct_df: DataFrame, block_rows: float) -> DataFrame:
    """Explode rows by bucket, drop single-row buckets, and assign each entry to a block."""
    entries_df = distinct_df.drop("digest").withColumn("home", F.explode("homes"))
    size_aggs = F.count("*").alias("n_rows"), _bucket_block_count(
        F.lit(True), block_rows
    ).alias("n_blocks")
    buckets_df = (
        entries_df.groupBy("home").agg(*size_aggs).filter("n_rows > 1").drop("n_rows")
    )
    joined_df = LookupTable(buckets_df, ["home"]).attach(entries_df, salt_by="id")
    return joined_df.withColumn("block", F.expr("pmod(xxhash64(id), n_blocks)"))


def _remaining_tiles(
    pending_df: DataFrame, components_df: DataFrame | None, block_rows: int
) -> DataFrame:
    """Build the tiles for rows outside their bucket's first block.

    If `components_df` is given, rows in a bucket's largest component need not be compared with each
    other. They are assigned to the trailing blocks, which are only paired with leading blocks.
    """
    pending_df = pending_df.drop("block", "n_blocks").withColumn("leads", F.lit(True))
    if components_df is not None:
        pending_df = materialize(
            pending_df.join(components_df.withColumnRenamed("node", "id"), "id", "left")
        )
        component_sizes_df = (
            pending_df.dropna(subset="root").groupBy("home", "root").count()
        )
        largest_df = component_sizes_df.groupBy("home").agg(
            F.expr("max(struct(count, root)).root AS largest")
        )
        pending_df = LookupTable(largest_df, ["home"]).attach(
            pending_df, "left", salt_by="id"
        )
        pending_df = pending_df.withColumn(
            "leads", F.expr("(root = largest) IS NOT TRUE")
        )
    is_leading = F.col("leads")
    row_hash = F.xxhash64("id", "home")
    counts_df = pending_df.groupBy("home").agg(
        _bucket_block_count(is_leading, block_rows).alias("n_leading"),
        _bucket_block_count(~is_leading, block_rows).alias("n_others"),
    )
    n_leading = F.col("n_leading")
    n_others = F.col("n_others")
    block = F.when(is_leading, F.pmod(row_hash, n_leading)).otherwise(
        n_leading + F.pmod(row_hash, n_others)
    )
    joined_df = LookupTable(counts_df.filter(n_leading > 0), ["home"]).attach(
        pending_df, salt_by="id"
    )
    return _tiles(
        joined_df.withColumns({"block": block, "n_blocks": n_leading + n_others}),
        n_leading,
    )


def _bucket_block_count(is_counted: Column, block_rows: float) -> Column:
    weight = F.when(
        is_counted, F.ceil(F.col("n_shingles") / _SHINGLES_PER_BLOCK_ROW)
    ).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / block_rows), F.count_if(is_counted))


def _tiles(entries_df: DataFrame, n_leading: Column) -> DataFrame:
    """Replicate each entry to its tiles, pairing each leading block with every block."""
    n_partners = F.when(F.col("block") < n_leading, F.col("n_blocks")).otherwise(
        n_leading
    )
    return entries_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).selectExpr(
        *("id", "copies", "n_shingles", "homes", "home", "block"),
        "least(block, partner) AS first_block",
        "greatest(block, partner) AS second_block",
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, only_once: bool
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, _TILE_KEY):
        bucket, first_block, second_block = (
            tile[name][0].as_py() for name in _TILE_KEY
        )
        left = right = tile
        if first_block != second_block:
            is_first = tile["block"].to_numpy() == first_block
            left, right = tile.filter(is_first), tile.filter(~is_first)
        if left.num_rows and right.num_rows:
            linked = _is_similar(left, right, threshold)
            linked = np.triu(linked, 1) if left is right else linked
            if only_once and linked.any():
                # Emit a pair that shares several buckets only from the lowest-numbered one.
                linked &= (
                    overlap_counts(
                        *(_earlier_buckets(s, bucket) for s in (left, right))
                    )
                    == 0
                )
            yield from links_to_stars(left, right, linked).to_batches()


def _is_similar(left: pa.Table, right: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of pairs with overlap >= threshold / (1 + threshold) * their combined size."""
    packed = (byte_view(side["shingles"]) for side in (left, right))
    overlaps = overlap_counts(
        *((data.view(np.uint64), offsets // 8) for data, offsets in packed)
    )
    sizes = np.add.outer(left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy())
    return (
        overlaps * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )


def _earlier_buckets(rows: pa.Table, home: int) -> tuple[np.ndarray, np.ndarray]:
    buckets, offsets = list_view(rows["homes"])
    return buckets[buckets < home], lengths_to_offsets(buckets < home)[offsets]
