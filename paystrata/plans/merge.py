"""Incremental merge of a later delivery into Silver, equivalent to a full rebuild.

Deduplication keeps the first record per id, so a later delivery can only add rows: new ids, and
earlier records whose missing parent has now arrived. First records excluded from Silver are stored
alongside it as pending rows (under ``_held``), so a merge never needs the raw history. Merges are
append-only and skip existing rows, which makes them idempotent and safe to resume after a failure.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import join_parent, semi_join_parent, anti_join_parent
from paystrata.operators.lookups import (
    find_candidate_rows,
    prefilter_by_values,
    split_by_key_bitmap,
    prefilter_by_key_bitmap,
)
from paystrata.operators.reshape import union_all
from paystrata.operators.skew import find_hot_keys
from paystrata.plans import silver
from paystrata.session import run_concurrently
from paystrata.sources.feeds import (
    DETAILS,
    TRANSACTIONS,
    USERS,
    Feed,
    Layer,
    read_layer,
)
from paystrata.sources.files import exists
from paystrata.sources.parquet import (
    COMPRESSION_OPTIONS,
    materialize,
    read_table,
    write_table,
)
from paystrata.tuning import is_large

CleaningTransform = Callable[[DataFrame, DataFrame], DataFrame]


def prepare_merges(raw: Layer, silver_dir: str) -> None:
    """Store the raw or Bronze records that were excluded from ``silver_dir`` as pending rows.

    Pending rows live in a hidden subdirectory of each table, so a rebuild cannot leave stale ones.
    """
    silver_layer = read_layer(raw.users.sparkSession, silver_dir)

    def write_pending_rows(feed: Feed, df: DataFrame, missing_ids: DataFrame) -> None:
        deduplicated = silver.deduplicate_feed(
            prefilter_by_key_bitmap(df, missing_ids, [feed.key]), feed
        )
        excluded = join_parent(deduplicated, missing_ids, [feed.key], "left_semi")
        write_table(excluded, _pending_rows_path(silver_dir, feed))

    transaction_ids = raw.transactions.select(TRANSACTIONS.key).union(
        raw.details.select(TRANSACTIONS.key)
    )
    missing_transaction_ids = _absent_ids(
        transaction_ids, silver_layer.transactions, TRANSACTIONS.key
    )

    def write_pending_details() -> None:
        # A detail is excluded only when its transaction is missing, so no other ids need comparing.
        candidate_ids = prefilter_by_key_bitmap(
            raw.details, missing_transaction_ids, [TRANSACTIONS.key]
        ).select(DETAILS.key)
        candidate_ids = materialize(candidate_ids, "suspects")
        existing = prefilter_by_key_bitmap(
            silver_layer.details, candidate_ids, [DETAILS.key]
        )
        write_pending_rows(
            DETAILS, raw.details, _absent_ids(candidate_ids, existing, DETAILS.key)
        )

    run_concurrently(
        raw.users.sparkSession,
        lambda: write_pending_rows(
            TRANSACTIONS, raw.transactions, missing_transaction_ids
        ),
        write_pending_details,
    )


def _absent_ids(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct ids in ``df`` that are missing from ``existing``, including null."""
    combined = union_all([df.select(key), existing.select(key, lit(1).alias("_kept"))])
    match_counts = combined.groupBy(key).agg(count("_kept").alias("_kept"))
    return materialize(match_counts.filter("_kept = 0").select(key), "left-out")


def merge_delivery(delivery: Layer, silver_dir: str) -> Layer:
    """Append a delivery to the Silver tables in ``silver_dir`` and return the updated tables."""
    spark = delivery.users.sparkSession
    if not all(
        exists(spark, _pending_rows_path(silver_dir, feed))
        for feed in (TRANSACTIONS, DETAILS)
    ):
        raise FileNotFoundError(
            f"{silver_dir} has no held rows. Call prepare_merges first."
        )
    silver_layer = read_layer(spark, silver_dir)
    users_path = f"{silver_dir}/{USERS.name}"
    new_users = silver.clean_users(
        _filter_new_rows(delivery.users, silver_layer.users, USERS)
    )
    users = _append(new_users, silver_layer.users, users_path)

    def merge_feed(
        feed: Feed,
        parent_key: str,
        parents: DataFrame,
        incoming_parents: DataFrame,
        clean: CleaningTransform,
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the incoming rows, and retry pending rows whose parent is in ``incoming_parents``."""
        incoming = delivery.by_name()[feed.name]
        target = silver_layer.by_name()[feed.name]
        pending = read_table(spark, _pending_rows_path(silver_dir, feed))
        retry_rows = prefilter_by_values(pending, incoming_parents, parent_key)
        hot_keys = find_hot_keys(retry_rows, parent_key, spread_by=feed.key)
        retry_rows = semi_join_parent(
            retry_rows, incoming_parents, parent_key, hot_keys
        ).withColumn("_new", lit(False))
        new_rows = _filter_new_rows(incoming, pending, feed).withColumn(
            "_new", lit(True)
        )
        new_rows = deduplicate_by_key(new_rows, feed.key).withColumnRenamed(
            "ingested_at", "_ingested_at"
        )
        candidates = materialize(union_all([new_rows, retry_rows]), "tried")

        unmatched = materialize(
            _filter_new_rows(candidates, target, feed), "not-in-silver"
        )
        cleaned = materialize(
            clean(unmatched, find_candidate_rows(parents, unmatched, parent_key)),
            "admitted",
        )
        excluded = anti_join_parent(unmatched.filter("_new"), cleaned, feed.key)
        _append(excluded, pending, _pending_rows_path(silver_dir, feed))
        return candidates, _append(cleaned, target, f"{silver_dir}/{feed.name}")

    candidate_transactions, transactions = merge_feed(
        TRANSACTIONS, USERS.key, users, delivery.users, silver.clean_transactions
    )
    _, details = merge_feed(
        DETAILS,
        TRANSACTIONS.key,
        transactions,
        candidate_transactions,
        silver.clean_details,
    )
    return Layer(users, transactions, details)


def _pending_rows_path(silver_dir: str, feed: Feed) -> str:
    return f"{silver_dir}/{feed.name}/_held/rows"


def _filter_new_rows(df: DataFrame, existing: DataFrame, feed: Feed) -> DataFrame:
    """Return rows whose id is not in ``existing``. Large inputs shuffle only possible matches."""
    existing_candidates = find_candidate_rows(existing, df, feed.key)
    possible_matches, new_rows = (
        split_by_key_bitmap(df, existing_candidates, [feed.key])
        if is_large(df)
        else (df, df.limit(0))
    )
    return anti_join_parent(possible_matches, existing_candidates, feed.key).union(
        new_rows
    )


def _append(df: DataFrame, target: DataFrame, path: str) -> DataFrame:
    conformed = union_all([target.limit(0), df]).to(target.schema)
    conformed.write.options(**COMPRESSION_OPTIONS).parquet(path, mode="append")
    return read_table(df.sparkSession, path, target.schema)
