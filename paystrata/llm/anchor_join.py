"""Link all 64-bit fingerprints within a Hamming distance, using a covering code's anchor points.

See Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce" (2014).
Every word lies within the covering radius of a codeword, its *home* anchor. Any similar word lies
within the radius plus the threshold of that anchor. So each word *probes* all anchors within that
distance, and is compared with the words that have that anchor as their home.

The anchors are the 2**26 words of the perfect Hamming code on 31 bits, whose radius is 1. A code on
all 64 bits would need tens of thousands of probes, so each half of a fingerprint is covered
separately: with four differing bits, either the first half has at most two or the second at most
one. This takes 171 probes and has no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    when,
    xxhash64,
)

from paystrata.llm.shards import Columns, map_groups
from paystrata.llm.staging import store
from paystrata.llm.vectors import expand_indices, iter_batch_slices

CHECK_BITS = 5
CODE_BITS = 2**CHECK_BITS - 1
COVERING_RADIUS = 1
MAX_DISTANCE = 7

# Hot anchors are detected on the smallest sample that still has this many rows per full tile.
_SAMPLES_PER_TILE = 50
_PAIR_BATCH_SIZE = 2**20
_SHARD_ROWS = 500_000


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 10_000
) -> DataFrame:
    """Return edges ``(fingerprint, linked)`` with the connected components of all similar pairs.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each shard of
    anchors emits only a spanning forest of the pairs it finds. To handle skew, the home and probe
    rows of a hot anchor are split into tiles of about ``tile_rows`` each and compared separately.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    hot_anchors = _find_hot_anchors(fingerprints, max_distance, tile_rows)
    assignments = (
        _assign_anchors(fingerprints, max_distance)
        .join(hot_anchors, "anchor", "left")
        .fillna(1, ["rows", "cols"])
    )

    is_home = col("home")
    rows = col("rows")
    cols = col("cols")
    replica = col("other")
    salt = xxhash64("fingerprint", "anchor")
    replicas = explode(sequence(lit(0), when(is_home, cols).otherwise(rows) - 1))
    tile = when(is_home, pmod(salt, rows) * cols + replica)
    tile = tile.otherwise(replica * cols + pmod(salt, cols))
    cell = shiftleft(tile, CODE_BITS + 1) + col("anchor")
    cells = assignments.withColumn("other", replicas).select(
        cell.alias("cell"), "fingerprint", "home"
    )
    compare_shard = partial(_compare_fingerprints, max_distance)
    return map_groups(
        cells, "cell", compare_shard, "fingerprint long, linked long", _SHARD_ROWS
    )


def build_syndrome_table(radius: int) -> list[list[int]]:
    """Return all error patterns of up to ``radius`` bits, grouped by syndrome."""
    patterns = [[] for _ in range(2**CHECK_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(CODE_BITS), weight):
            patterns[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(2**b for b in bits)
            )
    return patterns


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of the word's set bits."""
    checks = range(CHECK_BITS)
    masks = [
        sum(2**bit for bit in range(CODE_BITS) if (bit + 1) >> check & 1)
        for check in checks
    ]
    return sum(
        bit_count(word.bitwiseAND(masks[check])) % 2 * 2**check for check in checks
    )


def _assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per home or probed ``anchor``, flagged by ``home``."""

    def build_patterns_sql(threshold: int) -> str:
        """Build a SQL array, indexed by syndrome, of the home pattern and then all probe patterns."""
        home_table = build_syndrome_table(COVERING_RADIUS)
        probe_table = build_syndrome_table(COVERING_RADIUS + threshold)
        return _sql_array(
            _sql_array(home + probes) for home, probes in zip(home_table, probe_table)
        )

    thresholds = [t for t in (max_distance // 2, (max_distance - 1) // 2) if t >= 0]
    half, word = col("half"), col("word")
    patterns = expr(_sql_array(map(build_patterns_sql, thresholds)))[half][
        _syndrome(word)
    ]
    anchor = word.bitwiseXOR(col("bits")) + half * 2**CODE_BITS
    # The explode has a large fan-out, so repartition first to keep each task's input small.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        fingerprints.repartition(num_partitions, "fingerprint")
        .withColumn("half", explode(sequence(lit(0), lit(len(thresholds) - 1))))
        .withColumn(
            "word", expr(f"shiftright(fingerprint, 32 * half) & {2**CODE_BITS - 1}")
        )
        .select("*", posexplode(patterns).alias("way", "bits"))
        .select("fingerprint", anchor.alias("anchor"), (col("way") == 0).alias("home"))
    )


def _sql_array(items: Iterable) -> str:
    return f"array({', '.join(map(str, items))})"


def _find_hot_anchors(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return anchors that need multiple tiles, with their grid's ``rows`` (home) and ``cols`` (probe).

    Counts are estimated from a sample, which only affects how the comparisons are distributed.
    """
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)
    sample = fingerprints.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)

    def estimate_tile_count(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) * stride / tile_rows), lit(1))

    anchors = _assign_anchors(sample, max_distance).groupBy("anchor")
    grids = anchors.agg(
        estimate_tile_count(col("home")).alias("rows"),
        estimate_tile_count(~col("home")).alias("cols"),
    )
    return store(grids.filter(col("rows") * col("cols") > 1), "crowded-anchors")


def _compare_fingerprints(
    max_distance: int, shard: pa.RecordBatch
) -> Iterator[Columns]:
    cells, fingerprints, is_home = (
        column.to_numpy(zero_copy_only=False) for column in shard.columns
    )
    home_values = fingerprints[is_home]
    probe_values = fingerprints[~is_home]
    low, high = (
        np.searchsorted(cells[~is_home], cells[is_home], side)
        for side in ("left", "right")
    )
    forest = np.zeros((2, 0), np.int64)
    for batch in iter_batch_slices(high - low, _PAIR_BATCH_SIZE):
        home_idx, probe_offsets = expand_indices(high[batch] - low[batch])
        pairs = np.stack(
            [
                home_values[batch][home_idx],
                probe_values[low[batch][home_idx] + probe_offsets],
            ]
        )
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        similar_pairs = pairs[:, (distances > 0) & (distances <= max_distance)]
        if similar_pairs.size:
            forest = _build_star_forest(np.hstack([forest, similar_pairs]))
    yield list(forest)


def _build_star_forest(pairs: np.ndarray) -> np.ndarray:
    """Return edges from each non-root value to the minimum value of its connected component."""
    encoded = pa.array(pairs.ravel()).dictionary_encode()
    values, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    edges = ranks[encoded.indices.to_numpy()].reshape(2, -1)
    roots = np.arange(len(values))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([values, values[roots]])[:, roots != np.arange(len(values))]
