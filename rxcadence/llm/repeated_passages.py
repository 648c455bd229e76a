"""Exact substring deduplication with sharded suffix arrays, keeping the first occurrence.

A window is a substring of `min_bytes` bytes. Its anchor is its minimizer: the minimum hash over its
shorter, fixed-length substrings. Equal windows have equal anchors, and adjacent windows usually
share one. A window whose anchor occurs only once is unique. The rest are partitioned by their
anchor's `home` (see `KeyStats`), which co-locates duplicates so that a per-shard suffix array can
identify the first occurrence.

A skewed home that is too large for one shard is salted into slices. Each slice is deduplicated
locally, and the remaining windows are repartitioned using the full window as the anchor. A passage
found in a third of all documents is thus reduced to one copy per slice before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxcadence.llm.arrays import byte_view, parent_indices, run_offsets
from rxcadence.llm.shared_keys import (
    KeyStats,
    apply_with_shared_keys,
    block_count,
    group_round_robin,
    part_count,
)
from rxcadence.llm.suffix_array import permuted_lcp_array, suffix_array
from rxcadence.llm.texts import utf8_bytes
from rxcadence.operators.skew import LookupTable
from rxcadence.sources.workspace import materialize_with_total, materialize_and_cleanup

MIN_BYTES = 100
SHARD_BYTES = 2**20
PIECE_BYTES = 2**14

# Documents are ordered by ID. The text hash only distinguishes different texts with the same ID.
_DOCUMENT_KEY = ("doc_id", "text_hash")
_POSITION_KEY = (*_DOCUMENT_KEY, "start")
_SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, bytes binary, home long"
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long, bytes binary"

_CONTINUATION_BYTES = (b"\x80", b"\xbf")

# Anchor-to-window length ratio. Shorter anchors change less often but match more often by chance.
_ANCHOR_FRACTION = 0.64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_IN_CACHE = 2**14


def find_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Add a `repeats` column with the maximal (`start`, `end`) byte spans to remove from `text`.

    A byte is marked for removal if it belongs to a substring of `min_bytes` UTF-8 bytes that also
    occurs under a smaller `doc_id` or earlier in the same text. Substrings never cross documents,
    may overlap, and are matched against the original input. The result is exact regardless of the
    tuning parameters: each suffix array covers about `shard_bytes`, and long texts are processed
    in overlapping pieces of `piece_bytes`.

    Null, empty and short texts have no repeats, and rows with a null ID are excluded from matching.
    Rows with the same ID and text count as one document and get the same result. Different texts
    with the same ID are ordered by hash. An existing `repeats` column is replaced, and all other
    columns are preserved.
    """
    if min(min_bytes, shard_bytes, piece_bytes) < 1:
        raise ValueError("all sizes must be positive")
    key_cols = [
        F.col("doc_id").cast("long"),
        F.xxhash64(utf8_bytes()).alias("text_hash"),
    ]
    texts = documents.select(*key_cols, utf8_bytes().alias("bytes"))
    texts = texts.filter(f"doc_id IS NOT NULL AND length(bytes) >= {min_bytes}")

    def build_document_spans() -> DataFrame:
        span_dfs = _find_repeated_spans(
            _pieces(texts, min_bytes, piece_bytes), min_bytes, shard_bytes
        )
        return _merge_spans(reduce(DataFrame.unionByName, span_dfs))

    spans = materialize_and_cleanup(documents.sparkSession, build_document_spans)
    rows = documents.drop("repeats").select(*key_cols, F.struct("*").alias("row"))
    repeats = F.coalesce("repeats", F.array()).alias("repeats")
    # Avoid a broadcast join: spans grow with the corpus, and file sizes understate their true size.
    return rows.join(spans.hint("merge"), list(_DOCUMENT_KEY), "left").select(
        "row.*", repeats
    )


def deduplicated_bytes() -> Column:
    """Return the bytes of `text` with `repeats` removed. May split a multi-byte character."""
    return _concat_retained_spans(_bytes_between).cast("binary")


def deduplicated_text() -> Column:
    """Like `deduplicated_bytes`, but drop partially removed characters to keep the text valid."""
    has_no_repeats = F.size("repeats") == 0
    return F.when(has_no_repeats, F.col("text")).otherwise(
        _concat_retained_spans(_characters_between)
    )


def _concat_retained_spans(
    extract_span: Callable[[Column, Column, Column], Column],
) -> Column:
    def concat_spans(data: Column) -> Column:
        starts = F.array_prepend(F.col("repeats.end"), 0)
        ends = F.array_append(F.col("repeats.start"), F.length(data))
        return F.array_join(
            F.zip_with(starts, ends, lambda a, b: extract_span(data, a, b)), ""
        )

    # Bind the bytes to a lambda variable so they are copied from the text once, not once per span.
    return F.transform(F.array(utf8_bytes()), concat_spans)[0]


def _bytes_between(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start).cast("string")


def _characters_between(data: Column, start: Column, end: Column) -> Column:
    def find_char_boundary(offsets: list[Column]) -> Column:
        is_mid_char = [
            F.substring(data, p + 1, 1).between(*_CONTINUATION_BYTES) for p in offsets
        ]
        return F.coalesce(
            *(F.when(~flag, p) for flag, p in zip(is_mid_char, offsets)), offsets[0]
        )

    candidate_offsets = [start + step for step in range(4)], [
        end - step for step in range(4)
    ]
    return _bytes_between(data, *map(find_char_boundary, candidate_offsets))


def _pieces(texts: DataFrame, window: int, piece_bytes: int) -> DataFrame:
    """Split texts into overlapping pieces so that each window is contained in exactly one."""
    start_expr = (
        f"explode(sequence(0L, length(bytes) - {window}, {piece_bytes})) AS start"
    )
    piece_expr = f"substring(bytes, start + 1, {piece_bytes + window - 1}) AS bytes"
    return texts.selectExpr("*", start_expr).selectExpr(*_POSITION_KEY, piece_expr)


def _find_repeated_spans(
    pieces: DataFrame, window: int, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield the duplicate spans from each pass until no spans from salted homes are pending."""
    byte_length = F.length("bytes")
    total_bytes = pieces.agg(F.zeroifnull(F.sum(byte_length))).first()[0]
    anchor = max(1, round(_ANCHOR_FRACTION * window))
    while True:
        segments = apply_with_shared_keys(
            pieces,
            F.xxhash64(*_POSITION_KEY),
            block_count(
                pieces.sparkSession, _weighted_bytes(total_bytes, window, anchor)
            ),
            partial(_read_anchors, window=window, anchor=anchor),
            partial(_shared_segments, window=window),
            _SEGMENT_SCHEMA,
        )
        segments, shared_bytes = materialize_with_total(segments, byte_length)
        n_shards = part_count(pieces.sparkSession, shared_bytes, shard_bytes)
        slice_bytes = shard_bytes / 2
        if anchor < window:
            # High parallelism on a small input gives smaller shards, so scale slices down to match.
            slice_bytes = min(
                slice_bytes, max(shared_bytes / n_shards, shard_bytes / 16)
            )
        shards = group_round_robin(
            _with_shard(segments, n_shards, slice_bytes), "shard", n_shards
        )
        spans = shards.applyInArrow(
            lambda shard: _find_shard_repeats(shard, window), _SPAN_SCHEMA
        )
        spans, pending_bytes = materialize_with_total(spans, byte_length)
        yield spans.filter("bytes IS NULL").drop("bytes")
        if not pending_bytes:
            return
        if anchor == window and 2 * pending_bytes > total_bytes:
            # The slices were too small to hold multiple copies of their duplicated content.
            shard_bytes *= 2
        pieces = spans.filter("bytes IS NOT NULL").drop("end")
        total_bytes = pending_bytes
        anchor = window


def _weighted_bytes(total_bytes: int, window: int, anchor: int) -> int:
    """Scale up the byte count used for block sizing when nearly every window has its own anchor."""
    return total_bytes * 8 // min(8, window - anchor + 1)


def _with_shard(segments: DataFrame, n_shards: int, slice_bytes: float) -> DataFrame:
    """Assign shards by `home`, salting homes over `slice_bytes` across consecutive shards."""
    n_slices = F.ceil(F.sum(F.length("bytes")) / slice_bytes).alias("slices")
    hot_keys = LookupTable(
        segments.groupBy("home").agg(n_slices).filter("slices > 1"), ["home"]
    )
    salted = segments.withColumn("place", F.xxhash64(*_POSITION_KEY))
    return hot_keys.attach(salted, "left", salt_by="place").selectExpr(
        *_POSITION_KEY,
        "bytes",
        "slices IS NOT NULL AS is_sliced",
        f"pmod(xxhash64(home) DIV 2 + pmod(place, coalesce(slices, 1)), {n_shards}) AS shard",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. Assumes `end` increases with `start`."""
    ordered = F.sort_array(
        F.collect_list(F.expr("struct(int(start) AS start, int(end) AS end)"))
    )
    opening = (
        "filter(spans, (span, i) -> coalesce(span.start > get(spans, i - 1).end, true))"
    )
    closing = (
        "filter(spans, (span, i) -> coalesce(span.end < get(spans, i + 1).start, true))"
    )
    merged = f"zip_with({opening}, {closing}, (a, b) -> struct(a.start AS start, b.end AS end))"
    by_document = spans.groupBy(*_DOCUMENT_KEY).agg(ordered.alias("spans"))
    return by_document.selectExpr(*_DOCUMENT_KEY, f"{merged} AS repeats")


class _AnchoredBlock(NamedTuple):
    """A block's pieces and its runs of windows sharing an anchor, as offsets into `data`."""

    pieces: pa.Table
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    rows: np.ndarray


def _read_anchors(block: pa.Table, window: int, anchor: int) -> _AnchoredBlock:
    pieces = _sort_and_deduplicate(block)
    data, bounds = byte_view(pieces["bytes"])
    run_starts, anchors = _anchor_changes(data, window, anchor)
    window_ends = bounds[1:] - window + 1
    split_points = np.sort(np.concatenate([run_starts, bounds, window_ends]))
    starts, ends = split_points[:-1], split_points[1:]
    rows = np.searchsorted(bounds[:-1], starts, "right") - 1
    within_piece = (starts < ends) & (starts < window_ends[rows])
    starts = starts[within_piece]
    ends = ends[within_piece]
    rows = rows[within_piece]
    keys = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    return _AnchoredBlock(pieces, data, bounds, starts, ends, keys, rows)


def _anchor_changes(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor hash of each run of windows sharing an anchor.

    A run also ends when its anchor slides out of the window and is replaced by an equal hash. This
    keeps equal windows in separate runs, so a repeat within one text counts its anchor twice.
    """
    run_starts, anchors = [], []
    for offset in range(0, len(data) - window + 1, _WINDOWS_IN_CACHE):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_IN_CACHE + window], anchor
        )
        minima = _reduce_windows(np.minimum, hashes, 1, window - anchor + 1)
        is_run_end = (minima[1:] != minima[:-1]) | (
            hashes[: len(minima) - 1] == minima[:-1]
        )
        starts = np.flatnonzero(np.append(offset == 0, is_run_end))
        run_starts.append(starts + offset)
        anchors.append(minima[starts])
    return np.concatenate(run_starts), np.concatenate(anchors)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the `length` bytes starting at each position."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left >> 27) + (left << 13) + left ^ right

    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    return _reduce_windows(combine, words * _HASH_MULTIPLIER, width, length)


def _reduce_windows(
    combine: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _shared_segments(
    block: _AnchoredBlock, key_stats: KeyStats, window: int
) -> pa.Table:
    """Return each piece's maximal segments whose windows share a home, skipping unique anchors."""
    runs = run_offsets(block.rows, key_stats.homes)
    is_shared = key_stats.homes[runs[:-1]] >= 0
    first = runs[:-1][is_shared]
    last = runs[1:][is_shared] - 1
    starts = block.starts[first]
    ends = block.ends[last] + window - 1
    positions = _places(block.pieces, block.bounds, block.rows[first], starts)
    contents = {
        "bytes": _slice_bytes(block.data, starts, ends),
        "home": key_stats.homes[first],
    }
    return pa.table(positions | contents)


def _find_shard_repeats(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's duplicate spans, plus pending spans that may repeat in another slice.

    Only pending spans have non-null `bytes`. Identical segments are suffix-sorted once, and every
    copy after the first is reported as a duplicate in full.
    """
    segments = _sort_and_deduplicate(shard)
    contents = segments["bytes"].combine_chunks()
    is_first = pc.index_in(contents, contents).to_numpy() == np.arange(len(contents))
    duplicates = segments.filter(~is_first)
    ends = pc.add(duplicates["start"], pc.binary_length(duplicates["bytes"]))
    duplicate_spans = duplicates.select(_POSITION_KEY).append_column("end", ends)
    substring_spans = _find_segment_repeats(segments.filter(is_first), window)
    return pa.concat_tables(
        [substring_spans, duplicate_spans], promote_options="default"
    )


def _find_segment_repeats(segments: pa.Table, window: int) -> pa.Table:
    data, bounds = byte_view(segments["bytes"])
    rows = parent_indices(bounds)
    is_window_start = np.arange(len(data)) <= (bounds[1:] - window)[rows]
    is_repeat = _is_repeat(data, is_window_start, window)
    is_pending = is_window_start & ~is_repeat & segments["is_sliced"].to_numpy()[rows]

    runs = run_offsets(rows, is_repeat, is_pending)
    should_emit = (is_repeat | is_pending)[runs[:-1]]
    starts = runs[:-1][should_emit]
    ends = runs[1:][should_emit] + window - 1
    positions = _places(segments, bounds, rows[starts], starts)
    is_pending_span = is_pending[starts]
    pending_bytes = _slice_bytes(data, starts[is_pending_span], ends[is_pending_span])
    span_bytes = pending_bytes.take(
        pa.array(np.cumsum(is_pending_span) - 1, mask=~is_pending_span)
    )
    return pa.table(
        positions | {"end": positions["start"] + ends - starts, "bytes": span_bytes}
    )


def _is_repeat(
    data: np.ndarray, is_window_start: np.ndarray, window: int
) -> np.ndarray:
    """Flag windows that equal an earlier one. Equal windows are adjacent in the suffix array."""
    order = suffix_array(data)
    group_ids = np.cumsum((permuted_lcp_array(data, order) < window)[order])
    is_window = is_window_start[order]
    order = order[is_window]
    runs = run_offsets(group_ids[is_window])
    is_repeat = is_window_start.copy()
    is_repeat[np.minimum.reduceat(order, runs[:-1])] = False
    return is_repeat


def _sort_and_deduplicate(pieces: pa.Table) -> pa.Table:
    """Sort pieces by position key and drop duplicates caused by repeated input rows."""
    key_cols = [pieces[name].to_numpy() for name in _POSITION_KEY]
    order = np.lexsort(key_cols[::-1])
    return pieces.take(order[run_offsets(*(column[order] for column in key_cols))[:-1]])


def _places(
    pieces: pa.Table, bounds: np.ndarray, rows: np.ndarray, starts: np.ndarray
) -> dict:
    """Map offsets in the concatenated bytes of `pieces` to document keys and offsets."""
    positions = {name: pieces[name].to_numpy()[rows] for name in _POSITION_KEY}
    return positions | {"start": positions["start"] + starts - bounds[rows]}


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
    )
