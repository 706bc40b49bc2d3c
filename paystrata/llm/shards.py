"""Utilities for splitting partitions into size-bounded shards and reading their texts as arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.llm.vectors import sizes_to_offsets, iter_batch_slices, find_run_starts

SHARD_BYTES = 2 * 2**20
SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"

Columns = Sequence[pa.Array | np.ndarray | list]
ShardJob = Callable[[pa.RecordBatch], Iterable[Columns]]


def map_shards(
    df: DataFrame, func: ShardJob, schema: str, max_bytes: int = SHARD_BYTES
):
    """Apply ``func`` to shards containing at most ``max_bytes`` of ``text``.

    A text over the limit gets its own shard. ``func`` must yield columns in schema order.
    """

    def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(to_byte_buffer(batch["text"])[1])
            yield from (
                batch[shard_slice]
                for shard_slice in iter_batch_slices(sizes, max_bytes)
            )

    return _map_in_arrow(df, iter_shards, func, schema)


def map_groups(df: DataFrame, key: str, func: ShardJob, schema: str, shard_rows: int):
    """Apply ``func`` to shards of about ``shard_rows`` rows, sorted by ``key``.

    Groups are never split across shards, so the caller must bound the group size.
    """

    def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= shard_rows:
                combined = pa.concat_batches(buffered)
                last_group_start = find_run_starts(combined[key].to_numpy())[-1]
                buffered = [combined[last_group_start:]]
                yield combined[:last_group_start]
        if buffered:
            yield pa.concat_batches(buffered)

    return _map_in_arrow(
        df.repartition(key).sortWithinPartitions(key), iter_shards, func, schema
    )


def _map_in_arrow(
    df: DataFrame, iter_shards: Callable, func: ShardJob, schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in filter(len, iter_shards(batches)):
            for columns in func(shard):
                yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                    arrow_schema
                )

    return df.mapInArrow(process_partition, schema)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    _, offsets, data = (binary_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in order in a flat byte buffer.

    Word ``i`` is ``letters[edges[i]:edges[i + 1]]``, and text ``t`` contains the words from
    ``offsets[t]`` up to, but excluding, ``offsets[t + 1]``.
    """

    letters: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        """Split texts on any byte in ``separators``. ``lower`` first lowercases ASCII A-Z only."""
        data, offsets = to_byte_buffer(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        in_word = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        prev_in_word = np.zeros(len(data) + 1, bool)
        prev_in_word[1:] = in_word
        prev_in_word[offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        return cls(
            word_bytes,
            word_offsets,
            np.searchsorted(np.flatnonzero(is_word_start), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def values(self) -> pa.Array:
        """All words, as byte strings."""
        return from_byte_buffer(self.letters, self.edges)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by a space, and the word offsets."""
        return np.insert(self.letters, self.edges[1:], SPACE), sizes_to_offsets(
            np.diff(self.edges) + 1
        )
