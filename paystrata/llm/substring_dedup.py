"""Deduplicate passages by counting the Rabin-Karp hashes of all sliding word windows.

Each window is identified by a 96-bit fingerprint built from two polynomial hashes. For the 10**13
windows in a 100 TB corpus, the probability of any collision is about one in a thousand.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, collect_list, expr, shiftright, struct
from xxhash import xxh3_64_intdigest

from paystrata.llm import repeats
from paystrata.llm.documents import KEY, KEY_SCHEMA, select_keyed_texts
from paystrata.llm.shards import Columns, Words, map_shards
from paystrata.llm.staging import store
from paystrata.llm.vectors import (
    HASH_BASES,
    SPANS_TYPE,
    Spans,
    expand_indices,
    window_hashes,
)
from paystrata.operators.joins import join_parent

_WINDOWS_SCHEMA = (
    f"{KEY_SCHEMA}, start int, hash long, second_hash int, {repeats.COPIES_SCHEMA}"
)
_RESULT_SCHEMA = (
    f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, width: int = 35, passes: int = 3
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once.

    All occurrences are removed, including the first and duplicates within a document. Returns
    ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` word spans, and ``kept_text``
    (the remaining words joined by single spaces).

    Hashes are split into ``passes`` buckets and counted sequentially. Each pass rereads the input
    and shuffles only its own bucket. The total shuffle size is about four times the text size.

    Null or empty texts have no words, and nothing is removed from texts shorter than ``width``
    words. Identical rows count as duplicates of each other. Other columns are ignored, and empty
    input returns an empty result.
    """
    if width < 1 or passes < 1:
        raise ValueError("width and passes must be at least 1")
    bucket_dfs = [
        _find_duplicate_windows(docs, width, share, passes) for share in range(passes)
    ]
    bitmaps = reduce(DataFrame.union, bucket_dfs).groupBy(*KEY, "block")
    bitmaps = bitmaps.agg(bit_or("bits").alias("bits")).groupBy(*KEY)
    bitmaps = bitmaps.agg(collect_list(struct("block", "bits")).alias("marks"))
    annotated_docs = join_parent(select_keyed_texts(docs), bitmaps, KEY, "left")
    return map_shards(
        annotated_docs, partial(_remove_duplicate_spans, width), _RESULT_SCHEMA
    )


def _find_duplicate_windows(
    docs: DataFrame, width: int, share: int, passes: int
) -> DataFrame:
    """Return one hash bucket's duplicate window starts as a bitmap per 64-word ``block``."""
    hash_fn = partial(_hash_windows, width, share, passes)
    windows = map_shards(repeats.sort_deterministically(docs), hash_fn, _WINDOWS_SCHEMA)
    blocks = repeats.find_duplicate_hashes(windows, "hash", "second_hash").groupBy(
        *KEY, shiftright("start", 6).alias("block")
    )
    return store(
        blocks.agg(expr("bit_or(shiftleft(1L, start & 63)) AS bits")), "windows"
    )


def _hash_windows(
    width: int, share: int, passes: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.split(shard["text"])
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)[
        encoded.indices.to_numpy()
    ]

    rows, starts = expand_indices(np.maximum(words.counts - width + 1, 0))
    positions = words.offsets[rows] + starts
    hash1, hash2 = (
        window_hashes(word_hashes, width, base).view(np.int64) for base in HASH_BASES
    )
    selected = np.flatnonzero((hash1[positions] >> 32) % passes == share)
    hash1 = hash1[positions[selected]]
    hash2 = hash2[positions[selected]] >> 32
    keys = shard.select(KEY).take(rows[selected]).columns
    yield [
        *keys,
        starts[selected],
        hash1,
        hash2,
        *repeats.count_shard_duplicates(hash1),
    ]


def _remove_duplicate_spans(width: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    bitmaps = shard["marks"].flatten()
    rows, _ = expand_indices(
        pc.list_value_length(shard["marks"]).fill_null(0).to_numpy()
    )
    bits = np.unpackbits(
        bitmaps.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    bitmap_idx, bit_idx = np.divmod(np.flatnonzero(bits), 64)
    starts = 64 * bitmaps.field("block").to_numpy()[bitmap_idx] + bit_idx
    removed = Spans(rows[bitmap_idx], starts, starts + width).merged()

    words = Words.split(shard["text"])
    n_removed = removed.totals(len(shard))
    kept_words = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(words.counts - n_removed)),
        words.values.filter(removed.outside(words.offsets)).view(pa.large_string()),
    )
    kept_text = pc.binary_join(kept_words, pa.scalar(" ", pa.large_string()))
    yield [
        shard["doc_id"],
        words.counts,
        n_removed,
        removed.to_lists(len(shard)),
        kept_text,
    ]
