"""Incremental deduplication, joins and aggregations, updated one batch at a time.

Rows may arrive out of order and arbitrarily late, so a late row can replace a stored row whose
effects must then be retracted. Spark's streaming deduplication and joins do not support retraction,
and without a watermark they would keep unbounded state on the executors. These tables keep their
state in Parquet instead. Each update reads its inputs' changes, looks up the affected stored rows,
and writes its own changes. Updates are idempotent: a batch that is already committed is skipped.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from paystrata.operators.dedup import deduplicate_by_key, repeated_keys
from paystrata.operators.joins import join_parent
from paystrata.operators.lookups import (
    among,
    find_candidate_rows,
    prefilter_by_values,
    split_by_key_bitmap,
    prefilter_by_key_bitmap,
)
from paystrata.operators.reshape import union_all
from paystrata.operators.skew import find_hot_keys
from paystrata.session import map_concurrently
from paystrata.sources.changelog import (
    BATCH,
    SIGN,
    ChangeLog,
    as_inserts,
    as_deletes,
    as_updates,
)
from paystrata.sources.parquet import write_table
from paystrata.tuning import is_large

Transform = Callable[[DataFrame], DataFrame]
JoinTransform = Callable[[DataFrame, DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input unchanged (the identity transform)."""
    return rows


class IncrementalDeduplicator(ChangeLog):
    """Maintain the row with the lowest ``row_no`` seen so far for each key.

    ``prepare`` runs before rows are stored and must preserve every row and its key. For large
    batches, only rows that may duplicate an incoming or existing row are shuffled.
    """

    def __init__(
        self, path: str, template: DataFrame, key: str, prepare: Transform = unchanged
    ):
        self._prepare = prepare
        super().__init__(path, prepare(template), [key])

    def update(self, batch_id: int, rows: DataFrame) -> None:
        if self.has(batch_id):
            return
        (key,) = self.key
        incoming = self._prepare(rows)
        existing = find_candidate_rows(self.kept(batch_id), rows, key)
        unique_rows = incoming.limit(0)
        if is_large(rows):
            duplicate_keys = repeated_keys(
                rows.select(key).union(existing.select(key)), key
            )
            incoming, unique_rows = split_by_key_bitmap(incoming, duplicate_keys, [key])
            existing = prefilter_by_key_bitmap(existing, duplicate_keys, [key])
        changes = self._contest(batch_id, incoming, existing)
        self.commit(batch_id, changes.unionByName(as_inserts(unique_rows, batch_id)))

    def _contest(
        self, batch_id: int, incoming: DataFrame, existing: DataFrame
    ) -> DataFrame:
        """Return the changes needed to keep only the earliest row for each incoming key."""
        (key,) = self.key
        if existing is self.empty:
            return as_inserts(deduplicate_by_key(incoming, key), batch_id)

        def earliest_row(condition: Column) -> Column:
            return min_by(struct(*self.empty.columns), when(condition, col("row_no")))

        candidates = (
            union_all([as_inserts(incoming, batch_id), existing])
            .groupBy(key)
            .agg(
                earliest_row(isnotnull(SIGN)).alias("new"),
                earliest_row(isnull(SIGN)).alias("old"),
            )
        )
        # Existing keys that are absent from this batch have a null ``new`` and are filtered out.
        upserts = candidates.filter("old IS NULL OR new.row_no < old.row_no")
        return as_updates(upserts, col("new"), col("old"))


class IncrementalJoin(ChangeLog):
    """Maintain an inner join on the parent's key, regardless of which side arrives first.

    ``prepare_child`` and ``prepare_parent`` run before the join. They must be row-wise and preserve
    the keys, ``_batch`` and ``_sign``. ``sort_by`` orders the output for downstream lookups.
    ``extend`` may add columns to a batch's joined rows; it also gets that batch's parent changes.
    """

    def __init__(
        self,
        path: str,
        child: ChangeLog,
        parent: ChangeLog,
        prepare_child: Transform = unchanged,
        prepare_parent: Transform = unchanged,
        sort_by: Sequence[str] = (),
        extend: JoinTransform | None = None,
    ):
        self._child = child
        self._prepare_child = prepare_child
        self._parent = parent
        self._prepare_parent = prepare_parent
        self._extend = extend or (lambda joined, parent_changes: joined)
        template = self._extend(
            self._pairs(child.no_changes, parent.no_changes), parent.no_changes
        )
        super().__init__(path, template.drop(BATCH, SIGN), child.key, sort_by)

    def update(self, batch_id: int) -> None:
        if self.has(batch_id):
            return
        (join_key,) = self._parent.key
        child_changes = self._child.changes(batch_id)
        parent_changes = self._parent.changes(batch_id)
        joined = self._pairs(
            union_all(
                [
                    child_changes,
                    find_candidate_rows(
                        self._child.kept(batch_id), parent_changes, join_key
                    ),
                ]
            ),
            union_all(
                [
                    parent_changes,
                    find_candidate_rows(
                        self._parent.kept(batch_id), child_changes, join_key
                    ),
                ]
            ),
        )
        self.commit(batch_id, self._extend(joined, parent_changes))

    def _pairs(self, children: DataFrame, parents: DataFrame) -> DataFrame:
        """Compute the join delta, propagating inserts and deletes from either side.

        An insert is not joined to a delete, because those rows never coexisted. Unchanged rows have
        a null sign and are not joined to each other, because that result is already stored.
        """
        prepared_parents = self._prepare_parent(parents).withColumnsRenamed(
            {BATCH: "_parent_batch", SIGN: "_parent_sign"}
        )
        is_net_change = zeroifnull(SIGN) + zeroifnull("_parent_sign") != 0
        (join_key,), (child_key,) = self._parent.key, self._child.key
        hot = find_hot_keys(children, join_key, spread_by=child_key)
        return (
            join_parent(
                self._prepare_child(children),
                prepared_parents,
                [join_key],
                also=is_net_change,
                hot=hot,
            )
            .withColumns(
                {
                    BATCH: greatest(BATCH, "_parent_batch"),
                    SIGN: coalesce(SIGN, "_parent_sign"),
                }
            )
            .drop("_parent_batch", "_parent_sign")
        )


class IncrementalCounts(ChangeLog):
    """Maintain running counts in all non-key columns, dropping keys whose first count is 0.

    Use ``IncrementalAggregate`` for doubles: retracting a large value would leave rounding error.
    """

    def update(self, batch_id: int, increments: DataFrame) -> None:
        """Apply positive or negative increments, given as one row per key."""
        if self.has(batch_id):
            return
        increments = write_table(increments, f"{self.folder}/increments")
        candidates = prefilter_by_values(self.kept(batch_id), increments, self.key[0])
        existing = join_parent(candidates, increments, self.key, "left_semi")

        count_cols = [name for name in increments.columns if name not in self.key]
        is_existing = isnotnull(BATCH)
        new_sums = (F.sum(name).alias(name) for name in count_cols)
        old_sums = (
            F.sum(when(is_existing, col(name))).alias(name) for name in count_cols
        )
        totals = (
            union_all([existing, increments])
            .groupBy(self.key)
            .agg(
                struct(
                    *self.key, *new_sums, lit(batch_id).cast("long").alias(BATCH)
                ).alias("new"),
                struct(*self.key, *old_sums, F.max(BATCH).alias(BATCH)).alias("old"),
            )
        )
        new_row = when(col("new")[count_cols[0]] != 0, col("new"))
        old_row = when(isnotnull(f"old.{BATCH}"), col("old"))
        self.commit(batch_id, as_updates(totals, new_row, old_row))


class IncrementalAggregate(ChangeLog):
    """Maintain ``aggregate(prepare(source))``, recomputing only the groups affected by each batch.

    Use this for aggregates that do not support retraction, such as a maximum. ``prepare`` must be
    row-wise, and ``aggregate`` must process each group independently and return at most one row for
    it. Prefer a source sorted by one of ``group_cols``, so Parquet can skip other groups' pages.
    """

    def __init__(
        self,
        path: str,
        source: ChangeLog,
        group_cols: Sequence[str],
        aggregate: Transform,
        prepare: Transform = unchanged,
    ):
        self._source = source
        self._groups = list(group_cols)
        self._summarize = aggregate
        self._prepare = prepare
        super().__init__(path, aggregate(prepare(source.empty)), group_cols)

    def update(self, batch_id: int) -> None:
        if self.has(batch_id):
            return
        changes = self._prepare(self._source.changes(batch_id))
        existing = self._source.kept(batch_id)
        if existing is self._source.empty:
            self.commit(batch_id, as_inserts(self._summarize(changes), batch_id))
            return

        affected_groups = write_table(
            changes.select(self._groups).distinct(), f"{self.folder}/touched"
        )
        pushdown_filter = reduce(
            and_,
            map_concurrently(self.spark, partial(among, affected_groups), self._groups),
        )

        def filter_to_affected_groups(rows: DataFrame) -> DataFrame:
            candidates = prefilter_by_key_bitmap(
                rows.filter(pushdown_filter), affected_groups, self._groups
            )
            return join_parent(candidates, affected_groups, self._groups, "left_semi")

        inserts = changes.filter(col(SIGN) > 0)
        recomputed = self._summarize(
            union_all([filter_to_affected_groups(self._prepare(existing)), inserts])
        )
        outdated = filter_to_affected_groups(self.kept(batch_id))
        self.commit(
            batch_id,
            union_all([as_inserts(recomputed, batch_id), as_deletes(outdated)]),
        )
