"""Sort the suffixes of many short strings, one column of symbols at a time.

Implements Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of
string collections" (2013), with the longest common prefix (LCP) computation of Cox et al.,
"Lightweight LCP construction for very large collections of strings" (2016).

A spill file lists the suffixes inserted so far, in sorted order. Each entry holds the symbol
preceding the suffix, which forms the Burrows-Wheeler transform (BWT), and its LCP length with the
previous entry. Each step reads that file sequentially and writes the next, inserting one more
suffix of every string that reaches the current column. While writing, it computes the next step's
insert positions. Short strings are added late to keep the files small for as long as possible.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, SubTreeFileSystem

from paystrata.llm.vectors import sizes_to_offsets, is_run_start

BLOCK_ENTRIES = 2**17

_POSITION_BITS = 22


class SortedSuffixes(NamedTuple):
    """The suffix array (``starts``) and LCP array (``common``) of the non-empty suffixes."""

    starts: np.ndarray
    common: np.ndarray


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one step, in sorted order."""

    strings: np.ndarray
    places: np.ndarray
    common_above: np.ndarray
    common_below: np.ndarray


def sort_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    work_dir: str,
    block_entries: int = BLOCK_ENTRIES,
) -> SortedSuffixes:
    """Build the suffix and LCP arrays of the byte strings ``data[offsets[i]:offsets[i + 1]]``.

    Suffixes do not cross string boundaries. Ties are broken by string length, longest first, then
    by input order. ``work_dir`` is a directory URI; spill files are written to a temporary
    subdirectory that exists for the duration of the call.
    """
    is_used = np.bincount(data, minlength=256) > 0
    sentinel = int(is_used.sum())
    codes = (np.cumsum(is_used) - is_used).astype(np.min_scalar_type(sentinel))[data]
    longest_first = np.argsort(-np.diff(offsets), stable=True)
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    entry_dtype = np.dtype(
        [("symbol", codes.dtype), ("common", np.min_scalar_type(lengths[0] + 1))]
    )
    column = _SuffixColumn(*np.zeros((4, 0), np.int64))
    num_entries = 0
    num_active = 0

    with _create_temp_dir(work_dir) as temp_dir:
        spill_files = _SpillFiles(temp_dir, entry_dtype)
        temp_dir.open_output_stream("0").close()
        for step, column_idx in enumerate(range(lengths[0], -1, -1)):
            # Empty suffixes sort before all others.
            new_ids = np.arange(
                num_active, num_active := np.count_nonzero(lengths >= column_idx)
            )
            empty_suffixes = _SuffixColumn(new_ids, new_ids, 0 * new_ids, 0 * new_ids)
            column = _SuffixColumn(
                *np.hstack(
                    [empty_suffixes, column._replace(places=column.places + num_active)]
                )
            )
            symbols = (
                codes[starts[column.strings] + column_idx - 1]
                if column_idx
                else np.full(num_active, sentinel)
            )
            num_entries += num_active
            builder = _NextColumnBuilder(column.strings, symbols, sentinel, entry_dtype)
            for block, insert_positions in spill_files.insert(
                step, column, symbols, num_entries, block_entries
            ):
                builder.add(block, insert_positions)
            column = builder.next_column()
        with temp_dir.open_input_stream(str(lengths[0] + 1)) as source:
            entries = spill_files.read(source, num_entries)
    suffix_starts = _recover_suffix_starts(entries["symbol"], starts, lengths)
    return SortedSuffixes(suffix_starts, entries["common"][num_active:])


@contextmanager
def _create_temp_dir(work_dir: str) -> Iterator[FileSystem]:
    """Yield a unique temporary directory, so that attempts of the same task never share a file."""
    fs, parent = FileSystem.from_uri(work_dir)
    path = f"{parent}/{uuid4().hex}"
    fs.create_dir(path)
    try:
        yield SubTreeFileSystem(path, fs)
    finally:
        fs.delete_dir(path)


@dataclass(frozen=True)
class _SpillFiles:
    """One file of entries per step, each written once and read once sequentially."""

    folder: FileSystem
    entry: np.dtype

    def read(self, source: pa.NativeFile, count: int) -> np.ndarray:
        return np.frombuffer(source.read(count * self.entry.itemsize), self.entry)

    def insert(
        self,
        step: int,
        column: _SuffixColumn,
        symbols: np.ndarray,
        num_entries: int,
        block_entries: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge a column with the step's file, yielding each output block and its insert positions."""
        with (
            self.folder.open_input_stream(str(step)) as source,
            self.folder.open_output_stream(str(step + 1)) as target,
        ):
            for start in range(0, num_entries, block_entries):
                end = min(start + block_entries, num_entries)
                in_block = slice(*np.searchsorted(column.places, [start, end]))
                predecessors = slice(
                    *np.searchsorted(column.places, [start - 1, end - 1])
                )
                positions = column.places[in_block] - start
                block, is_existing = np.empty(end - start, self.entry), np.ones(
                    end - start, bool
                )
                is_existing[positions] = False
                raw_dtype = f"V{self.entry.itemsize}"
                block.view(raw_dtype)[is_existing] = self.read(
                    source, len(block) - len(positions)
                ).view(raw_dtype)
                block["common"][column.places[predecessors] + 1 - start] = (
                    column.common_below[predecessors]
                )
                block["common"][positions] = column.common_above[in_block]
                block["symbol"][positions] = symbols[in_block]
                target.write(block.view(np.uint8))
                yield block, positions
        self.folder.delete_file(str(step))


class _NextColumnBuilder:
    """Builds the next column incrementally from the blocks streamed in one step.

    The rank of ``cS`` among suffixes starting with ``c`` equals the rank of ``S`` among entries
    with symbol ``c`` (LF mapping). The LCP of two adjacent suffixes there is 1 plus the minimum LCP
    between their entries. Only each symbol's count and last entry are carried across blocks.
    """

    def __init__(
        self,
        string_ids: np.ndarray,
        symbols: np.ndarray,
        sentinel: int,
        entry_dtype: np.dtype,
    ):
        self.strings, self.symbols = string_ids, symbols
        self.ranks, self.above, self.below = np.zeros((3, len(string_ids)), np.int64)
        self.counts = np.zeros(sentinel + 1, np.int64)
        self.last = np.zeros(0, entry_dtype)
        self.last_owners = np.zeros(0, np.int64)
        self.passed = 0

    def add(self, block: np.ndarray, insert_positions: np.ndarray) -> None:
        symbols = np.concatenate([self.last["symbol"], block["symbol"]])
        lcp = np.concatenate(
            [self.last["common"], block["common"], block["common"][:1]]
        )
        pending = np.flatnonzero(self.last_owners >= 0)
        query_positions = np.concatenate([pending, len(self.last) + insert_positions])
        suffix_ids = np.concatenate(
            [self.last_owners[pending], self.passed + np.arange(len(insert_positions))]
        )
        self.passed += len(insert_positions)

        # Similar strings produce long runs of one symbol. Each queried entry gets its own run.
        is_boundary = np.append(is_run_start(symbols), True)
        is_boundary[query_positions] = is_boundary[query_positions + 1] = True
        run_bounds = np.flatnonzero(is_boundary)

        # Sorting the packed (symbol, run) keys groups runs by symbol and preserves file order.
        keys = np.left_shift(
            symbols.take(run_bounds[:-1]), _POSITION_BITS, dtype=np.uint32
        )
        keys |= np.arange(len(keys), dtype=np.uint32)
        query_order = np.argsort(symbols[query_positions], stable=True)
        query_keys = keys[np.searchsorted(run_bounds, query_positions)[query_order]]
        keys.sort()
        alphabet = np.arange(len(self.counts) + 1, dtype=np.uint32)
        bucket_bounds = np.searchsorted(keys, alphabet << _POSITION_BITS)
        key_idx = np.searchsorted(keys, query_keys)
        runs = (keys & (2**_POSITION_BITS - 1)).astype(np.intp)
        run_offsets = sizes_to_offsets(np.diff(run_bounds).take(runs))
        bucket_starts = bucket_bounds[:-1]
        bucket_ends = bucket_bounds[1:]
        rank_offsets = self.counts - (self.counts > 0) - run_offsets[bucket_starts]
        self.counts = rank_offsets + run_offsets[bucket_ends]

        positions = query_positions[query_order]
        sorted_ids = suffix_ids[query_order]
        query_symbols = symbols[positions].astype(np.intp)
        self.ranks[sorted_ids] = run_offsets[key_idx] + rank_offsets[query_symbols]
        has_neighbour = key_idx > bucket_starts[query_symbols]
        prev_positions = run_bounds[runs[key_idx[has_neighbour] - 1] + 1] - 1
        self.above[sorted_ids[has_neighbour]] = 1 + _range_minimum(
            lcp, prev_positions, positions[has_neighbour]
        )
        has_neighbour = key_idx + 1 < bucket_ends[query_symbols]
        self.below[sorted_ids[has_neighbour]] = 1 + _range_minimum(
            lcp, positions[has_neighbour], run_bounds[runs[key_idx[has_neighbour] + 1]]
        )

        last_positions = np.sort(
            run_bounds[runs[bucket_ends[bucket_ends > bucket_starts] - 1] + 1] - 1
        )
        self.last, self.last_owners = np.empty(
            len(last_positions), block.dtype
        ), np.full(len(last_positions), -1)
        self.last["symbol"] = symbols[last_positions]
        self.last["common"] = _range_minimum(
            lcp, np.append(-1, last_positions[:-1]), last_positions
        )
        _, last_idx, query_idx = np.intersect1d(
            last_positions, query_positions, assume_unique=True, return_indices=True
        )
        self.last_owners[last_idx] = suffix_ids[query_idx]

    def next_column(self) -> _SuffixColumn:
        """Return the next suffixes to insert, with their positions among the non-empty suffixes."""
        positions = (np.cumsum(self.counts) - self.counts)[self.symbols] + self.ranks
        order = np.argsort(self.symbols, stable=True)
        return _SuffixColumn(
            *(
                field[order]
                for field in (self.strings, positions, self.above, self.below)
            )
        )


def _range_minimum(
    values: np.ndarray, start_exclusive: np.ndarray, end_inclusive: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range ``values[start_exclusive + 1 : end_inclusive + 1]``.

    Reversing the order keeps ``reduceat`` from also reducing the gaps between ascending ranges.
    """
    bounds = np.column_stack([start_exclusive[::-1], end_inclusive[::-1]]).ravel() + 1
    return np.minimum.reduceat(values, bounds)[::2][::-1]


def _recover_suffix_starts(
    bwt: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Invert the BWT by traversing each string backwards, recording each suffix's start offset."""
    num_strings = len(starts)
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, stable=True)] = np.arange(
        num_strings, num_strings + len(bwt)
    )
    suffix_starts = np.empty(len(bwt) - num_strings, np.int64)
    positions = np.arange(num_strings)
    for length in range(1, lengths[0] + 1):
        positions = lf_mapping[positions[: np.count_nonzero(lengths >= length)]]
        suffix_starts[positions - num_strings] = (starts + lengths - length)[
            : len(positions)
        ]
    return suffix_starts
