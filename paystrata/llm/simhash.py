"""Near-duplicate document grouping by Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from paystrata.llm.anchor_join import link_similar_fingerprints
from paystrata.llm.documents import KEY, KEY_SCHEMA, key_columns, select_keyed_texts
from paystrata.llm.shards import Columns, Words, map_shards
from paystrata.llm.staging import store
from paystrata.llm.vectors import expand_indices, find_run_starts
from paystrata.operators.components import find_connected_components
from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import join_parent
from paystrata.operators.skew import HotKeys, find_keys_above_threshold
from paystrata.tuning import HOT_KEY_ROWS, get_setting

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's key and SimHash ``fingerprint`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the text's XXH64 shingle hashes, including
    duplicates. A shingle is ``shingle_words`` consecutive words joined by spaces, with A-Z
    lowercased. A shorter text forms a single shingle, and null or empty text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    func = partial(_compute_fingerprints, shingle_words)
    return map_shards(select_keyed_texts(docs), func, f"{KEY_SCHEMA}, fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's key, ``fingerprint``, ``component`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked into connected components; the
    zero fingerprint gets no special treatment. ``component`` is the component's smallest
    fingerprint, and ``component_id`` is its smallest ``doc_id`` (null only if all its ids are).
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Other
    columns are ignored. Empty input returns no rows.
    """
    doc_hashes = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct_hashes = store(
        doc_hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
        "distinct",
    )
    edges = link_similar_fingerprints(
        distinct_hashes.select("fingerprint"), max_distance
    )
    roots = find_connected_components(store(edges, "links")).toDF("fingerprint", "root")

    components = join_parent(distinct_hashes, roots, ["fingerprint"], "left")
    components = components.withColumn(
        "component", coalesce("root", "fingerprint")
    ).drop("root")
    components = store(components, "classes")
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    hot_keys = _find_skewed_keys(components, "component", "fingerprint")
    components = join_parent(
        components.drop("first"), component_ids, ["component"], hot=hot_keys
    )
    hot_keys = _find_skewed_keys(doc_hashes, "fingerprint", "doc_id")
    return join_parent(doc_hashes, components, ["fingerprint"], hot=hot_keys)


def deduplicate_groups(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    All input columns are preserved. Ties on id are broken by row contents, so exactly one row
    remains per group.
    """
    representatives = deduplicate_by_key(
        groups, "component", [asc_nulls_last("doc_id"), "text_key"]
    )
    representatives = store(representatives.select(_to_scalar_key(*KEY)), "keepers")
    keyed_docs = docs.select(struct("*").alias("doc"), _to_scalar_key(*key_columns()))
    distinct_docs = deduplicate_by_key(
        keyed_docs, "key", [to_json(col("doc").dropFields("text"))]
    )
    return distinct_docs.join(representatives, "key").select("doc.*")


def _find_skewed_keys(staged_df: DataFrame, key: str, salt_by: str) -> HotKeys | None:
    """Find the keys to salt: hot keys, and any with over half an average partition's rows."""
    spark = staged_df.sparkSession
    rows_per_partition = staged_df.count() // int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return find_keys_above_threshold(
        staged_df,
        key,
        salt_by,
        min(rows_per_partition // 2 + 1, get_setting(spark, HOT_KEY_ROWS)),
    )


def _to_scalar_key(*columns: Column | str) -> Column:
    """Concatenate a composite key into one column so a join can reuse a window's partitioning."""
    return concat_ws(":", *columns).alias("key")


def _compute_fingerprints(
    shingle_words: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.split(shard["text"], lower=True)
    data, word_offsets = words.spaced()
    widths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - widths + 1
    row_indices, first_words = expand_indices(shingle_counts)
    first_words += words.offsets[row_indices]
    text = data.tobytes()
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + widths[row_indices]] - 1

    bit_counts = np.zeros((len(shard), 64), np.int64)
    for batch_start in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            text[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
        )
        _accumulate_bit_counts(bit_counts, row_indices[batch], hashes)
    packed_bits = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    yield [*shard.select(KEY).columns, packed_bits.view("<i8").ravel()]


def _accumulate_bit_counts(
    bit_counts: np.ndarray, row_indices: np.ndarray, hashes: np.ndarray
) -> None:
    """Add the set bits of each row's hashes to ``bit_counts`` in place.

    Each uint64 packs eight one-byte counters, so at most 255 hashes are summed at a time to avoid
    overflow.
    """
    lanes = (
        np.unpackbits(hashes.view(np.uint8), bitorder="little")
        .view(np.uint64)
        .reshape(-1, 8)
    )
    chunk_starts = np.union1d(
        find_run_starts(row_indices), np.arange(0, len(row_indices), 255)
    )
    chunk_counts = np.add.reduceat(lanes, chunk_starts).view(np.uint8)
    row_starts = find_run_starts(row_indices[chunk_starts])
    bit_counts[row_indices[chunk_starts[row_starts]]] += np.add.reduceat(
        chunk_counts, row_starts, dtype=np.int64
    )
