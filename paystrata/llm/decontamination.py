"""Find benchmark passages in training documents, using a suffix array per training shard.

The documents are not shuffled. Each task builds suffix arrays over the words of its shards and
looks up every suffix of the benchmark in them. The benchmark is broadcast in blocks of bounded
size, and each block costs one scan of the corpus.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case and punctuation.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    floor,
    greatest,
    isnotnull,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from paystrata.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_document_results,
    select_keyed_texts,
    word_count,
)
from paystrata.llm.shards import Columns, Words, map_shards
from paystrata.llm.staging import store
from paystrata.llm.suffix_arrays import SENTINEL, find_ranges, build_suffix_array
from paystrata.llm.vectors import expand_indices, iter_batch_slices
from paystrata.operators.joins import join_parent
from paystrata.operators.ranking import rank_all
from paystrata.sources.parquet import empty_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_BYTES = 8 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SHARD_BYTES = 4 * 2**20
_OCCURRENCE_BATCH_SIZE = 2**20


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the location and length of every maximal exact match of at least ``width`` words.

    Shorter items must match in full. Returns the document key, ``item_id``, and ``doc_start``,
    ``item_start`` and ``length`` in words. A block holds at most ``block_bytes`` plus one item.

    Null and empty texts never match. Benchmark rows sharing an ``item_id``, which may be null,
    are searched separately and reported under that id.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    spark = docs.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"{KEY_SCHEMA}, item_id {id_type}, doc_start long, item_start long, length long"
    )
    block_matches = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        block = spark.sparkContext.broadcast(_encode_items(items))
        search = partial(_search_shard, block, width)
        block_matches.append(
            store(
                map_shards(select_keyed_texts(docs), search, schema, _SHARD_BYTES),
                "matches",
            )
        )
        block.destroy()
    return reduce(DataFrame.union, block_matches, empty_table(spark, schema))


def summarize_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_matches`` for each document row.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match), the sorted ``item_ids``, the
    ``longest_match`` with its location (or null; the last one on ties) and ``contaminated``.
    A null text has zero words. Duplicate rows get the same result, other columns are ignored, and
    empty input produces empty output.
    """
    span = struct("doc_start", (col("doc_start") + col("length")).alias("doc_end"))
    match_stats = matches.groupBy(*KEY).agg(
        _interval_union_length(sort_array(collect_set(span))).alias("n_hit"),
        sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
        F.max(struct("length", "doc_start", "item_id", "item_start")).alias(
            "longest_match"
        ),
    )
    word_counts = select_keyed_texts(docs).select(
        *KEY, word_count(col("text"), WORD_PATTERN).alias("n_words")
    )
    return join_parent(word_counts, match_stats, KEY, "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        "longest_match",
        isnotnull("n_hit").alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_matches``, preserving all input columns."""
    contaminated_keys = store(matches.select(*KEY).distinct(), "contaminated")
    return join_document_results(docs, contaminated_keys, "left_anti").select("doc.*")


def _interval_union_length(spans: Column) -> Column:
    """Return the total length of the union of sorted intervals."""

    def make_state(max_end: Column, total: Column) -> Column:
        return struct(max_end.alias("reach"), total.alias("total"))

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.doc_end)
        return make_state(
            max_end, acc.total + max_end - greatest(acc.reach, span.doc_start)
        )

    zero = lit(0).cast("long")
    return aggregate(spans, make_state(zero, zero), merge_span).total


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    text_bytes = octet_length("text")
    items = benchmark.select("item_id", "text").filter(text_bytes > 0).distinct()
    ranked = rank_all(items, ["item_id", xxhash64("text")], {"bytes": text_bytes})
    block = floor((col("bytes") - text_bytes) / block_bytes).alias("block")
    blocks = store(ranked.select("item_id", "text", block), "benchmark")
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield pa.concat_batches(
            blocks.filter(col("block") == block_id).toArrow().to_batches()
        )


def _encode_items(
    items: pa.RecordBatch,
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    words = Words.split(items["text"], _SEPARATORS, lower=True)
    vocabulary = words.values.unique()
    return items["item_id"], vocabulary, *_encode_words(words, vocabulary)


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word ids and text offsets. ``SENTINEL`` ends each text and replaces unknown words."""
    ids = pc.index_in(words.values, vocabulary).fill_null(SENTINEL - 1).to_numpy() + 1
    symbols = np.insert(
        ids.astype(np.min_scalar_type(len(vocabulary))), words.offsets[1:], SENTINEL
    )
    return symbols, words.offsets + np.arange(len(words.offsets))


def _search_shard(
    block: Broadcast, width: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    item_ids, vocabulary, item_tokens, item_offsets = block.value
    doc_tokens, doc_offsets = _encode_words(
        Words.split(shard["text"], _SEPARATORS, lower=True), vocabulary
    )
    suffix_array = build_suffix_array(doc_tokens)

    item_lengths = np.diff(item_offsets) - 1
    min_match_lengths = np.clip(item_lengths, 1, width)
    item_idx, item_starts = expand_indices(item_lengths - min_match_lengths + 1)
    item_positions = item_offsets[item_idx] + item_starts
    low, high = find_ranges(
        doc_tokens,
        suffix_array,
        item_tokens,
        item_positions,
        min_match_lengths[item_idx],
    )

    for batch in iter_batch_slices(high - low, _OCCURRENCE_BATCH_SIZE):
        query_idx, range_offsets = expand_indices(high[batch] - low[batch])
        query_idx += batch.start
        doc_positions = suffix_array[low[query_idx] + range_offsets]
        prev_tokens = item_tokens[item_positions[query_idx] - 1]
        is_match_start = (prev_tokens == SENTINEL) | (
            prev_tokens != doc_tokens[doc_positions - 1]
        )
        query_idx = query_idx[is_match_start]
        doc_positions = doc_positions[is_match_start]
        doc_idx = np.searchsorted(doc_offsets, doc_positions, "right") - 1
        yield [
            *shard.select(KEY).take(doc_idx).columns,
            item_ids.take(item_idx[query_idx]),
            doc_positions - doc_offsets[doc_idx],
            item_starts[query_idx],
            _common_prefix_lengths(
                doc_tokens, doc_positions, item_tokens, item_positions[query_idx]
            ),
        ]


def _common_prefix_lengths(
    doc_tokens: np.ndarray,
    doc_positions: np.ndarray,
    item_tokens: np.ndarray,
    item_positions: np.ndarray,
) -> np.ndarray:
    lengths = np.zeros(len(doc_positions), int)
    active_idx = np.arange(len(doc_positions))
    while len(active_idx):
        lengths[active_idx] += 1
        next_tokens = item_tokens[item_positions[active_idx] + lengths[active_idx]]
        is_equal = (
            next_tokens == doc_tokens[doc_positions[active_idx] + lengths[active_idx]]
        )
        active_idx = active_idx[is_equal & (next_tokens != SENTINEL)]
    return lengths
