"""Vectorized array utilities shared by operators running in executor tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Two odd multipliers with well-mixed bits, for two independent polynomial hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

SPANS_TYPE = "array<struct<start: long, end: long>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of one oversized item."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(is_run_start(values))


def window_hashes(
    values: np.ndarray, width: int, base: int = HASH_BASES[0]
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of every window of ``width`` unsigned values.

    The rolling hash is computed as a scaled difference of two prefix sums, which takes constant
    time per window and avoids a Python loop.
    """
    n_windows = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(pow(base, -1, 2**64), len(values)), out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:n_windows]) * _powers(base, len(values))[
        width - 1 :
    ]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


class Spans(NamedTuple):
    """Half-open intervals, each within one row of a shard."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Spans":
        """Build spans from one list of ``start``/``end`` structs per row. Nulls count as empty."""
        flat = lists.flatten()
        rows, _ = expand_indices(pc.list_value_length(lists).fill_null(0).to_numpy())
        return cls(rows, flat.field("start").to_numpy(), flat.field("end").to_numpy())

    def to_lists(self, row_count: int) -> pa.Array:
        """Convert to an Arrow array with one list per row. Spans must be sorted by row."""
        flat = pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"])
        offsets = np.searchsorted(self.rows, np.arange(row_count + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)

    def merged(self) -> "Spans":
        """Merge overlapping or adjacent spans and return them sorted by row and start."""
        if not len(self.rows):
            return self
        row_offsets = self.rows * (self.ends.max() + 1)
        order = np.argsort(self.starts + row_offsets)
        rows = self.rows[order]
        starts = self.starts[order]
        row_offsets = row_offsets[order]
        max_ends = np.maximum.accumulate(self.ends[order] + row_offsets)
        is_start = np.append(True, (starts + row_offsets)[1:] > max_ends[:-1])
        return Spans(
            rows[is_start],
            starts[is_start],
            (max_ends - row_offsets)[np.roll(is_start, -1)],
        )

    def totals(self, row_count: int) -> np.ndarray:
        """Return the total span length for each row."""
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )

    def outside(self, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of uncovered positions, given row ``offsets``. Spans must be merged."""
        boundaries = (
            np.column_stack([self.starts, self.ends]) + offsets[self.rows, None]
        ).ravel()
        lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
