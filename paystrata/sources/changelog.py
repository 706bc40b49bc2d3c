"""A merge-on-read Parquet table stored as an append-only log of per-batch changes.

The ``batch=N`` directory holds batch N's inserts (``_sign=1``) and deletes (``_sign=-1``). The
current state is all inserts minus all deletes. ``_batch``, the batch that inserted a row,
distinguishes versions of a key. A batch is committed once its write completes and is never
rewritten, so replays are idempotent. The current state is periodically compacted to ``snapshot=N``,
from which later reads start. A batch is marked ``_followed`` before the next one is written, so the
directory is re-listed only after another writer has modified it. Concurrent writers are not
supported.
"""

import re
from collections.abc import Iterable, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit

from paystrata.operators.joins import join_parent
from paystrata.operators.lookups import split_by_key_bitmap
from paystrata.sources import files
from paystrata.sources.parquet import (
    SUCCESS_MARKER,
    COMPRESSION_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    empty_table,
)
from paystrata.tuning import is_large

BATCH = "_batch"
SIGN = "_sign"
ADDED, REMOVED = 1, -1

_FOLLOWED = "_followed"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
# Delta-encode sorted keys, since small pages are too short for compression to exploit the order.
_DELTA_ENCODING_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.writer.version": "v2"}


def as_inserts(df: DataFrame, batch_id: int) -> DataFrame:
    """Convert rows to insert records for the given batch."""
    return df.withColumns({BATCH: lit(batch_id).cast("long"), SIGN: lit(ADDED)})


def as_deletes(existing_df: DataFrame) -> DataFrame:
    """Convert rows read from the table to delete records."""
    return existing_df.withColumn(SIGN, lit(REMOVED))


def diff_rows(old_df: DataFrame, new_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the changes that turn stored ``old_df`` rows into ``new_df``, omitting unchanged rows.

    If ``new_df`` is large, only rows that may exist in ``old_df`` are shuffled for comparison.
    """
    candidates, unmatched = (
        split_by_key_bitmap(new_df, old_df, new_df.columns)
        if is_large(new_df)
        else (new_df, new_df.limit(0))
    )
    versions = (
        as_inserts(candidates, batch_id)
        .unionByName(as_deletes(old_df))
        .groupBy(new_df.columns)
    )
    net_changes = versions.agg(F.min(BATCH).alias(BATCH), F.sum(SIGN).alias(SIGN))
    return net_changes.filter(col(SIGN) != 0).unionByName(
        as_inserts(unmatched, batch_id)
    )


def as_updates(df: DataFrame, new: Column, old: Column) -> DataFrame:
    """Emit an insert for each ``new`` struct and a delete for each ``old`` one, skipping nulls."""
    versions = explode(create_map(lit(ADDED), new, lit(REMOVED), old)).alias(
        SIGN, "row"
    )
    return df.select(versions).filter(isnotnull("row")).select("row.*", SIGN)


class ChangeLog:
    """A change log table with the schema of ``template``.

    Files are sorted by ``sort_by`` and ``key`` and use small pages, so lookups scan few rows.
    """

    batches_per_snapshot = 100

    def __init__(
        self,
        folder: str,
        template: DataFrame,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
    ):
        self.spark = template.sparkSession
        self.folder = folder
        self.key = list(key)
        self._order = [*sort_by, *key]
        self.no_changes = empty_table(self.spark, as_inserts(template, 0).schema)
        self.empty = self.no_changes.drop(SIGN)
        self._batches: list[int] = []
        self._snapshots: list[int] = []

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(
            self.spark, f"{self.folder}/batch={batch_id}/{SUCCESS_MARKER}"
        )

    def commit(self, batch_id: int, changes: DataFrame) -> None:
        """Write a batch's changes, unless the batch is already committed."""
        self._catch_up()
        committed_ids = self._batches
        if batch_id in committed_ids:
            return
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch {batch_id} is older than batch {committed_ids[-1]} in {self.folder}"
            )
        if committed_ids:
            files.write_text(self.spark, self._mark_of_last_batch(), "")
        self._write(
            changes.selectExpr(*self.no_changes.columns), f"batch={batch_id}", SIGN
        )
        self._batches = [*committed_ids, batch_id]
        last_snapshot_id = max(self._snapshots, default=-1)
        if (
            sum(committed_id > last_snapshot_id for committed_id in self._batches)
            >= self.batches_per_snapshot
        ):
            self._write(
                self.current().repartitionByRange(*self.key), f"snapshot={batch_id}"
            )
            self._snapshots = [*self._snapshots, batch_id]

    def changes(self, batch_id: int) -> DataFrame:
        """Return a committed batch's inserts and deletes, including the ``_sign`` column."""
        reader = self.spark.read.schema(self.no_changes.schema)
        return reader.parquet(files.escape_glob(f"{self.folder}/batch={batch_id}"))

    def kept(self, batch_id: int) -> DataFrame:
        """Return the table state before the batch, excluding rows that the batch deleted."""
        return self._live(added_before=batch_id)

    def current(self) -> DataFrame:
        """Return the current table state."""
        return self._live(added_before=inf)

    def _live(self, added_before: float) -> DataFrame:
        self._catch_up()
        snapshot_ids = [
            snapshot_id for snapshot_id in self._snapshots if snapshot_id < added_before
        ]
        last_snapshot_id = max(snapshot_ids, default=-1)
        batch_ids = [
            batch_id
            for batch_id in self._batches
            if last_snapshot_id < batch_id <= added_before
        ]
        inserts = self._read(
            [
                f"{self.folder}/snapshot={snapshot_id}"
                for snapshot_id in snapshot_ids[-1:]
            ]
            + self._parts(
                ADDED, (batch_id for batch_id in batch_ids if batch_id < added_before)
            )
        )
        delete_paths = self._parts(REMOVED, batch_ids)
        if not delete_paths:
            return inserts
        deletes = self._read(delete_paths)
        join_keys = [*self.key, BATCH]
        if not is_large(inserts):
            return join_parent(inserts, deletes, join_keys, "left_anti")
        candidates, unmatched = split_by_key_bitmap(inserts, deletes, join_keys)
        return unmatched.unionByName(
            join_parent(candidates, deletes, join_keys, "left_anti")
        )

    def _catch_up(self) -> None:
        if not self._batches or files.exists(self.spark, self._mark_of_last_batch()):
            self._snapshots, self._batches = self._finished("snapshot"), self._finished(
                "batch"
            )

    def _mark_of_last_batch(self) -> str:
        return f"{self.folder}/batch={self._batches[-1]}/{_FOLLOWED}"

    def _finished(self, prefix: str) -> list[int]:
        pattern = f"{files.escape_glob(self.folder)}/{prefix}=*/{SUCCESS_MARKER}"
        markers = files.matching(self.spark, pattern)
        return sorted(int(re.search(r"=(\d+)/[^/]+$", marker)[1]) for marker in markers)

    def _parts(self, sign: int, batch_ids: Iterable[int]) -> list[str]:
        paths = (
            f"{self.folder}/batch={batch_id}/{SIGN}={sign}" for batch_id in batch_ids
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.empty
        reader = self.spark.read.schema(self.empty.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(files.escape_glob, paths))

    def _write(self, df: DataFrame, subdir: str, *partition_columns: str) -> None:
        writer = df.sortWithinPartitions(
            *partition_columns, *self._order
        ).write.options(**_SMALL_PAGE_OPTIONS)
        writer = writer.options(
            **SUCCESS_MARKER_OPTIONS,
            **_DELTA_ENCODING_OPTIONS,
            partitionOverwriteMode="static",
        )
        writer.parquet(
            f"{self.folder}/{subdir}",
            mode="overwrite",
            partitionBy=list(partition_columns),
        )
