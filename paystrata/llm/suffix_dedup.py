"""Deduplicate long byte strings with per-shard suffix arrays, keeping the first occurrence.

A suffix array only finds duplicates within its own input, so texts are partitioned by content.
Each window of ``width`` bytes has an *anchor* (minimizer): the minimum hash of its n-grams.
Equal windows have equal anchors. A *segment* is a span of text whose windows share an anchor.

1. Split texts into segments. A segment whose anchor occurs only once cannot contain a duplicate.
2. Deduplicate identical segments, keeping the earliest, and split any remaining hot anchors.
3. Partition segments by anchor and use each shard's suffix array to find first occurrences.
   Segments holding the only remaining occurrence of their anchor are excluded from the array,
   as are a segment's leading and trailing windows whose hashes are unique within the shard.
4. All other windows in the candidate segments from step 1 are duplicates; remove their bytes.

Hashes are only used for partitioning and pruning. Every match is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
)

from paystrata.llm import repeats
from paystrata.llm.collection_bwt import sort_suffixes
from paystrata.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from paystrata.llm.shards import (
    Columns,
    from_byte_buffer,
    map_groups,
    map_shards,
    to_byte_buffer,
)
from paystrata.llm.staging import store
from paystrata.llm.vectors import (
    SPANS_TYPE,
    Spans,
    expand_indices,
    sizes_to_offsets,
    is_run_start,
    iter_batch_slices,
    window_hashes,
)
from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import join_parent
from paystrata.sources.files import qualify_path, create_scratch_folder

# Windows per chunk when hashing long texts, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 2**16

# ``twice`` flags a segment with its anchor at two positions, which may have internal duplicates.
_ANCHOR_SCHEMA = "anchor long, twice boolean"
_ANCHORED_SPANS_SCHEMA = (
    f"{KEY_SCHEMA}, start int, windows int, {_ANCHOR_SCHEMA}, {repeats.COPIES_SCHEMA}"
)
_SEGMENTS_SCHEMA = f"{KEY_SCHEMA}, start long, {_ANCHOR_SCHEMA}, text binary"
_FIRST_OCCURRENCES_SCHEMA = f"{KEY_SCHEMA}, start long, end long"
_RESULT_SCHEMA = (
    f"doc_id long, n_bytes long, n_removed long, removed {SPANS_TYPE}, kept binary"
)


def remove_later_copies(
    docs: DataFrame,
    width: int = 100,
    shard_pieces: int = 20_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document; occurrences may
    overlap. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``removed`` byte spans and
    the ``kept`` bytes, which are binary because a span boundary can split a multi-byte character.

    Each suffix array covers about ``shard_pieces`` segments and is built on disk under
    ``work_dir``, a URI that Arrow can open on the executors. It defaults to the cluster's shared
    scratch directory.

    Null texts are treated as empty, and texts shorter than ``width`` are unchanged. Null IDs sort
    last, and texts with the same ID are ordered by hash. Rows with the same ID and text count as
    one document and get the same result. Other columns are ignored, and empty input returns an
    empty result.
    """
    if width < 1 or shard_pieces < 1:
        raise ValueError("width and shard_pieces must be at least 1")
    spark, gram = docs.sparkSession, (width + 2) // 3
    work_dir = work_dir or quote(
        qualify_path(spark, create_scratch_folder(spark, "suffixes")), safe="/:@"
    )

    anchored_spans = map_shards(
        repeats.sort_deterministically(docs),
        partial(_assign_anchors, width, gram),
        _ANCHORED_SPANS_SCHEMA,
    )
    segment = struct(
        "start", (col("start") + col("windows")).alias("end"), "anchor", "twice"
    )
    candidates = repeats.find_duplicate_hashes(anchored_spans, "anchor").groupBy(*KEY)
    candidates = store(
        candidates.agg(sort_array(collect_set(segment)).alias("shared")), "shared"
    )

    segments = join_parent(select_keyed_texts(docs), candidates, KEY)
    segments = store(
        map_shards(segments, partial(_extract_segments, width), _SEGMENTS_SCHEMA),
        "pieces",
    )
    segments = _split_hot_anchors(segments, width, gram, shard_pieces)
    shard_fn = partial(_find_first_occurrences, width, work_dir)
    first_spans = map_groups(
        segments, "anchor", shard_fn, _FIRST_OCCURRENCES_SCHEMA, shard_pieces
    ).groupBy(*KEY)
    first_spans = store(
        first_spans.agg(collect_list(struct("start", "end")).alias("firsts")), "firsts"
    )

    doc_spans = join_parent(candidates, first_spans, KEY, "left")
    annotated_docs = join_parent(select_keyed_texts(docs), doc_spans, KEY, "left")
    return map_shards(
        annotated_docs, partial(_remove_duplicate_spans, width), _RESULT_SCHEMA
    )


def _split_hot_anchors(
    segments: DataFrame, width: int, gram: int, max_segments: int
) -> DataFrame:
    """Limit each anchor to ``max_segments`` segments while preserving first occurrences.

    Common phrases cause skew by anchoring many distinct segments. These segments are re-split with
    progressively longer n-grams, up to the window width, where an anchor identifies one string.
    """
    order_by = [asc_nulls_last("doc_id"), "text_key", "start"]
    completed_dfs = []
    while True:
        segments = store(
            deduplicate_by_key(segments, "text", order_by), "distinct-pieces"
        )
        counts = segments.groupBy("anchor").count()
        hot_anchors = store(
            counts.filter(col("count") > max_segments).select("anchor"), "crowded"
        )
        if gram == width or hot_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, segments)
        completed_dfs.append(
            join_parent(segments, hot_anchors, ["anchor"], "left_anti")
        )
        gram = min(width, gram + (width + 2) // 3)
        segments = join_parent(segments, hot_anchors, ["anchor"], "left_semi")
        segments = map_shards(
            segments, partial(_resplit_segments, width, gram), _SEGMENTS_SCHEMA
        )


def _split_into_segments(
    data: np.ndarray, offsets: np.ndarray, width: int, gram: int
) -> Iterator[tuple[Spans, np.ndarray, np.ndarray]]:
    """Yield the segments' window-start spans, anchors and repeated-anchor flags."""
    byte_hashes = np.random.SeedSequence(0).generate_state(256, np.uint64)
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + width).bit_length() - 1)
    start_limits = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    boundaries = np.concatenate([offsets, start_limits])
    for base in range(0, len(data) - width + 1, _CHUNK_SIZE):
        hashes = window_hashes(
            byte_hashes.take(data[base : base + _CHUNK_SIZE + width - 1]), gram
        )
        packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        min_positions = (
            _sliding_minimum(packed, width - gram + 1) & position_mask
        ).view(np.int64)
        anchors = hashes.view(np.int64).take(min_positions)

        is_start = is_run_start(anchors)
        is_start[
            boundaries[(boundaries >= base) & (boundaries < base + len(is_start))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(is_start))
        rows = np.searchsorted(offsets, base + starts, "right") - 1
        run_idx, split_idx = expand_indices(
            -((starts - ends) // width) * (base + starts < start_limits[rows])
        )
        rows = rows[run_idx]
        starts = starts[run_idx] + split_idx * width
        ends = np.minimum(ends[run_idx], starts + width)
        spans = Spans(rows, base + starts - offsets[rows], base + ends - offsets[rows])
        yield spans, anchors[starts], min_positions[starts] != min_positions[ends - 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _assign_anchors(width: int, gram: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    chunks = [
        (*spans, *rest)
        for spans, *rest in _split_into_segments(
            *to_byte_buffer(shard["text"]), width, gram
        )
    ]
    if chunks:
        rows, starts, ends, anchors, has_repeated_anchor = map(
            np.concatenate, zip(*chunks)
        )
        salts, counts = repeats.count_shard_duplicates(anchors)
        keys = shard.select(KEY).take(rows).columns
        yield [
            *keys,
            starts,
            ends - starts,
            anchors,
            has_repeated_anchor,
            salts,
            counts + has_repeated_anchor,
        ]


def _extract_segments(width: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    spans = Spans.from_lists(shard["shared"])
    segments = shard["shared"].flatten()
    labels = [spans.starts, segments.field("anchor"), segments.field("twice")]
    yield from _pieces(shard, spans, labels, width)


def _resplit_segments(
    width: int, gram: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    for spans, anchors, has_repeated_anchor in _split_into_segments(
        *to_byte_buffer(shard["text"]), width, gram
    ):
        starts = shard["start"].to_numpy()[spans.rows] + spans.starts
        yield from _pieces(shard, spans, [starts, anchors, has_repeated_anchor], width)


def _pieces(
    shard: pa.RecordBatch, spans: Spans, labels: Columns, width: int
) -> Iterator[Columns]:
    """Yield the row key, labels and covered bytes for each span of window starts."""
    data, offsets = to_byte_buffer(shard["text"])
    positions = offsets[spans.rows] + spans.starts
    lengths = spans.ends - spans.starts + width - 1
    for batch in iter_batch_slices(lengths, 4 * _CHUNK_SIZE):
        segment_idx, byte_idx = expand_indices(lengths[batch])
        strings = from_byte_buffer(
            data[positions[batch][segment_idx] + byte_idx],
            sizes_to_offsets(lengths[batch]),
        )
        keys = shard.select(KEY).take(spans.rows[batch]).columns
        yield [*keys, *(label[batch] for label in labels), strings]


def _find_first_occurrences(
    width: int, work_dir: str, shard: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the first occurrence of each window in a shard's segments, as window-start spans."""
    is_start = is_run_start(shard["anchor"].to_numpy())
    is_unique = (
        is_start
        & np.roll(is_start, -1)
        & ~shard["twice"].to_numpy(zero_copy_only=False)
    )
    singletons = shard.filter(is_unique)
    starts = singletons["start"].to_numpy()
    lengths = pc.binary_length(singletons["text"]).to_numpy()
    yield [*singletons.select(KEY).columns, starts, starts + lengths - width + 1]
    if is_unique.all():
        return

    candidates = shard.filter(~is_unique).sort_by(
        [(name, "ascending") for name in (*KEY, "start")]
    )
    data, offsets = to_byte_buffer(candidates["text"])
    rows, starts = expand_indices(np.diff(offsets) - width + 1)
    is_first = _is_first_occurrence(data, rows, offsets[rows] + starts, width, work_dir)
    rows, starts, ends = Spans(
        rows[is_first], starts[is_first], starts[is_first] + 1
    ).merged()
    segment_starts = candidates["start"].to_numpy()[rows]
    yield [
        *candidates.select(KEY).take(rows).columns,
        segment_starts + starts,
        segment_starts + ends,
    ]


def _is_first_occurrence(
    data: np.ndarray,
    segment_idx: np.ndarray,
    places: np.ndarray,
    width: int,
    work_dir: str,
) -> np.ndarray:
    """Return whether the window at each byte offset in ``places`` is a first occurrence.

    Sorting is quadratic in segment length, so unique leading and trailing windows are trimmed.
    """
    _, counts = repeats.count_shard_duplicates(window_hashes(data, width)[places])
    is_unique = counts == 1
    if is_unique.all():
        return is_unique
    candidates = places[~is_unique]
    is_start = is_run_start(segment_idx[~is_unique])
    starts = candidates[is_start]
    ends = candidates[np.roll(is_start, -1)] + width
    span_idx, byte_idx = expand_indices(ends - starts)
    source_positions = starts[span_idx] + byte_idx

    suffixes = sort_suffixes(
        data[source_positions], sizes_to_offsets(ends - starts), work_dir
    )
    # Equal windows are adjacent in the suffix array, and the segments are in corpus order.
    first_starts = np.minimum.reduceat(
        suffixes.starts, np.flatnonzero(suffixes.common < width)
    )
    is_first = np.zeros(len(data), bool)
    is_first[source_positions[first_starts]] = True
    return is_unique | is_first[places]


def _remove_duplicate_spans(width: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = to_byte_buffer(shard["text"])
    candidates, first_spans = (
        Spans.from_lists(shard[name]).merged() for name in ("shared", "firsts")
    )
    is_duplicate = ~candidates.outside(offsets) & first_spans.outside(offsets)
    continues_run = np.concatenate(
        [[False], is_duplicate[:-1] & is_duplicate[1:], [False]]
    )[: len(data) + 1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    last_starts = np.flatnonzero(is_duplicate & ~continues_run[1:])
    rows = np.searchsorted(offsets, starts, "right") - 1
    removed = Spans(
        rows, starts - offsets[rows], last_starts + width - offsets[rows]
    ).merged()

    n_bytes = np.diff(offsets)
    n_removed = removed.totals(len(shard))
    kept_bytes = from_byte_buffer(
        data[removed.outside(offsets)], sizes_to_offsets(n_bytes - n_removed)
    )
    yield [
        shard["doc_id"],
        n_bytes,
        n_removed,
        removed.to_lists(len(shard)),
        kept_bytes,
    ]
