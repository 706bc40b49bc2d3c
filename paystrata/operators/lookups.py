"""Predicate pushdown and bitmap filters that prune a stored table to the rows a batch may match."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    expr,
    get,
    getbit,
    isnull,
    left,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from paystrata.tuning import estimated_bytes, is_large

# Maximum size of an IN list. Larger value sets are covered by up to MAX_RANGES range predicates.
MAX_IN_LIST_VALUES = 2_000
MAX_RANGES = 32
_MAX_PREFIX_LENGTH = 24
# For large batches, use only the bitmap filter if the table-to-batch size ratio is at most this.
FULL_SCAN_RATIO = 16
# The false positive rate is about 1 / BITMAP_BITS_PER_KEY until the bitmap reaches its 64 MB cap.
BITMAP_BITS_PER_KEY = 16
MAX_SIEVE_BITS = 2**29


def among(rows: DataFrame, name: str) -> Column:
    """Build a predicate for Parquet page skipping that matches all values of a column in ``rows``.

    False positives are possible, so this is a prefilter and cannot replace a join.
    """
    sql_type = rows.schema[name].dataType.simpleString()

    def to_sql_literal(value: object) -> str:
        return f"CAST(string(X'{str(value).encode().hex()}') AS {sql_type})"

    values = _probe_distinct_values(rows, name)
    if len(values) > MAX_IN_LIST_VALUES:
        ranges = _compute_prefix_ranges(rows, name, values)
        range_clauses = (
            " AND ".join(map(to_sql_literal, bounds))
            for bounds in ranges
            if None not in bounds
        )
        condition = " OR ".join(
            f"`{name}` BETWEEN {clause}" for clause in range_clauses
        )
        has_null = (None, None) in ranges
    else:
        in_list = ", ".join(
            to_sql_literal(value) for value in values if value is not None
        )
        condition = f"`{name}` IN ({in_list})" if in_list else "false"
        has_null = None in values
    return expr(condition) | isnull(name) if has_null else expr(condition)


def prefilter_by_values(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Filter ``table`` to the values of column ``name`` in ``rows``, allowing false positives."""
    has_files = len(table._jdf.inputFiles()) > 0
    return table.filter(among(rows, name)) if has_files else table


def split_by_key_bitmap(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``table``, without shuffling it, into possible key matches with ``rows`` and the rest.

    The keys are hashed into a size-capped bitmap, which is broadcast. Hash collisions cause false
    positives, so this cannot replace a join. ``rows`` is counted eagerly, so materialize it first.
    """
    num_bits = min(BITMAP_BITS_PER_KEY * rows.count() + 1, MAX_SIEVE_BITS)
    key_hash = xxhash64(*(col(key).cast(table.schema[key].dataType) for key in keys))
    position = pmod(key_hash, lit(num_bits)) + 1
    bucket = bitmap_bucket_number(position)
    bit = bitmap_bit_position(position).cast("int")
    # Each probe would copy the whole binary value, so unpack its 4,096 bytes into big-endian words.
    word_sql = "bigint(conv(hex(substring(_bytes, start, 8)), 16, -10))"
    bitmap = broadcast(
        rows.select(bucket.alias("_block"), bit.alias("_bit"))
        .groupBy("_block")
        .agg(bitmap_construct_agg("_bit").alias("_bytes"))
        .selectExpr(
            "_block", f"transform(sequence(1, 4096, 8), start -> {word_sql}) AS _words"
        )
    )
    is_set = getbit(get("_words", shiftright(bit, 6)), (bit % 64).bitwiseXOR(56)) == 1
    in_bitmap = (bucket == col("_block")) & is_set
    return table.join(bitmap, in_bitmap, "left_semi"), table.join(
        bitmap, in_bitmap, "left_anti"
    )


def prefilter_by_key_bitmap(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most table rows whose keys are not in ``rows``. Small tables are returned unchanged."""
    return split_by_key_bitmap(table, rows, keys)[0] if is_large(table) else table


def find_candidate_rows(table: DataFrame, rows: DataFrame, name: str) -> DataFrame:
    """Apply ``prefilter_by_values``, then ``prefilter_by_key_bitmap`` for widely scattered values.

    The first step is skipped for a large batch comparable in size to the table, where computing
    and evaluating ranges costs more than it saves.
    """
    use_full_scan = is_large(rows) and estimated_bytes(
        table
    ) <= FULL_SCAN_RATIO * estimated_bytes(rows)
    return prefilter_by_key_bitmap(
        table if use_full_scan else prefilter_by_values(table, rows, name), rows, [name]
    )


def _probe_distinct_values(rows: DataFrame, name: str) -> list:
    """Return all distinct values of a column, or a subset larger than ``MAX_IN_LIST_VALUES``.

    The first rows of a large table often exceed the limit already, which avoids a full shuffle.
    """
    projected = rows.select(name)
    distinct_rows = (
        set(projected.take(2 * MAX_IN_LIST_VALUES)) if is_large(rows) else ()
    )
    if len(distinct_rows) <= MAX_IN_LIST_VALUES:
        distinct_rows = projected.distinct().take(MAX_IN_LIST_VALUES + 1)
    return [value for (value,) in distinct_rows]


def _compute_prefix_ranges(rows: DataFrame, name: str, sample: Sequence) -> list[tuple]:
    """Return (min, max) per prefix, using the longest prefix length that fits ``MAX_RANGES``.

    A late-arriving ID then gets its own range instead of widening one to cover the full history.
    The values in ``sample`` rule out longer prefixes, so most lengths are never queried.
    """
    length = _MAX_PREFIX_LENGTH + 1
    while True:
        texts = [str(value) for value in sample if value is not None]
        length = max(
            n for n in range(length) if len({text[:n] for text in texts}) <= MAX_RANGES
        )
        prefix = left(col(name).cast("string"), lit(length))
        groups = (
            rows.groupBy(prefix).agg(F.min(name), F.max(name)).take(MAX_IN_LIST_VALUES)
        )
        sample = [low for _, low, _ in groups if low is not None]
        if len(sample) <= MAX_RANGES:
            return [(low, high) for _, low, high in groups]
