"""Raw rows excluded from Silver, with their rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import flag_parent_exists, join_parent, anti_join_parent
from paystrata.operators.reshape import union_labelled
from paystrata.operators.skew import HotKeys, find_hot_keys
from paystrata.plans import silver
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, USERS, Feed, Layer

VERSION_COLUMNS = ("user_id", "amount", "status", "created_at")


def orphans(raw: Layer) -> DataFrame:
    """Return transactions and details whose foreign key has no match in the raw parent table."""

    def find_orphans(
        feed: Feed, df: DataFrame, parent: DataFrame, join_key: str
    ) -> DataFrame:
        hot_keys = find_hot_keys(df, join_key, spread_by="row_no")
        return anti_join_parent(df, parent, join_key, hot_keys).select(
            "row_no", col(feed.key).alias("record_id"), col(join_key).alias("parent_id")
        )

    orphans_by_table = {
        TRANSACTIONS.name: find_orphans(
            TRANSACTIONS, raw.transactions, raw.users, USERS.key
        ),
        DETAILS.name: find_orphans(
            DETAILS, raw.details, raw.transactions, TRANSACTIONS.key
        ),
    }
    return union_labelled(orphans_by_table, "table_name")


def rejected(raw: Layer) -> DataFrame:
    """Return full rejected rows with ``table_name``, ``record_id`` and the first ``reason``.

    Only the first record per key is validated. Results are joined back on the unique ``row_no`` and
    unmatched rows are marked as duplicates, which avoids shuffling all copies of an id to one task.
    """
    users = raw.users.groupBy(USERS.key).agg(
        F.min("row_no").alias("row_no"), lit(None).cast("string").alias("reason")
    )
    deduplicated = deduplicate_by_key(
        silver.normalize_status(raw.transactions), TRANSACTIONS.key
    )
    transactions = _judged(
        deduplicated, raw.users, silver.find_hot_users(raw.transactions)
    )
    parents = transactions.select(
        TRANSACTIONS.key, isnull("reason").alias("parent_kept")
    )
    details = join_parent(
        deduplicate_by_key(raw.details, DETAILS.key),
        parents,
        [TRANSACTIONS.key],
        "left",
        hot=silver.find_hot_transactions(raw.details),
    ).withColumn(
        "reason",
        when(isnull("parent_kept"), "unknown_transaction").when(
            ~col("parent_kept"), "rejected_transaction"
        ),
    )

    def select_rejected(feed: Feed, df: DataFrame, validated: DataFrame) -> DataFrame:
        validation_results = validated.select(
            "row_no", lit(True).alias("is_first"), "reason"
        )
        return (
            df.join(validation_results, "row_no", "left")
            .withColumn(
                "reason", when(col("is_first"), col("reason")).otherwise("duplicate")
            )
            .filter(isnotnull("reason"))
            .select(col(feed.key).alias("record_id"), "reason", *df.columns)
        )

    validated_feeds = zip(raw.by_feed(), (users, transactions, details))
    return union_labelled(
        {
            feed.name: select_rejected(feed, df, validated)
            for (feed, df), validated in validated_feeds
        },
        "table_name",
    )


def find_conflicting_duplicates(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Find transaction ids with conflicting duplicates and flag dropped valid corrections."""
    duplicate_ids = (
        transactions.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .count()
        .filter(col("count") > 1)
    )
    hot_keys = find_hot_keys(transactions, "transaction_id", spread_by="row_no")
    versions = (
        join_parent(
            transactions, duplicate_ids, ["transaction_id"], "left_semi", hot=hot_keys
        )
        .transform(silver.normalize_status)
        .groupBy("transaction_id", *VERSION_COLUMNS)
        .agg(count("*").alias("copies"), F.min("row_no").alias("row_no"))
    )
    is_valid = isnull("reason")
    differing_columns = (
        when(_has_multiple_values(name), name) for name in VERSION_COLUMNS
    )
    return (
        _judged(
            versions, users, find_hot_keys(transactions, "user_id", spread_by="row_no")
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("row_no").alias("first_row_no"),
            concat_ws(",", *differing_columns).alias("differing"),
            (bool_or(is_valid) & ~min_by(is_valid, "row_no")).alias("valid_copy_lost"),
        )
        .filter(col("versions") > 1)
    )


def _judged(
    transactions: DataFrame, users: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Add ``reason``: the first validation rule a normalized row fails, or null if it is valid."""
    reason = (
        when(~silver.has_valid_amount(), "bad_amount")
        .when(~silver.has_valid_status(), "bad_status")
        .when(~col("known_user"), "unknown_user")
    )
    flagged = flag_parent_exists(transactions, users, USERS.key, "known_user", hot_keys)
    return flagged.withColumn("reason", reason)


def _has_multiple_values(column_name: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    partly_null = count(column_name).between(1, count("*") - 1)
    return partly_null | (F.min(column_name) != F.max(column_name))
