"""Silver: the first record of every id, if it is valid and its parent survived.

Deduplication comes before the filters, so an invalid first record removes its id even when a later
copy is valid. Ids compare exactly, and null matches null. Columns that cleaning does not know pass
through unchanged.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lower, when

from paystrata.functions.dates import parse_timestamp
from paystrata.functions.numbers import is_positive, nan_to_null
from paystrata.functions.text import normalize
from paystrata.operators.dedup import (
    repartition_and_deduplicate,
    deduplicate_with_minimal_shuffle,
    deduplicate_by_key,
)
from paystrata.operators.joins import (
    ORPHAN_COLUMN,
    flag_orphans,
    join_parent_keep_keys,
    parent_key,
    semi_join_stored_parent,
)
from paystrata.operators.skew import HotKeys, find_hot_keys
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, USERS, Feed, Layer
from paystrata.sources.parquet import bucket_count, write_bucketed, write_table
from paystrata.tuning import is_large

SUCCESS, FAILED = STATUSES = ("success", "failed")


def succeeded() -> Column:
    """Whether a cleaned row's payment went through."""
    return col("status") == SUCCESS


def failed() -> Column:
    """Whether a cleaned row's payment failed."""
    return col("status") == FAILED


def has_valid_amount() -> Column:
    """Whether the amount is a number above zero. Never null."""
    return is_positive(col("amount"))


def has_valid_status() -> Column:
    """Whether the status is exactly one of the allowed ones. Never null."""
    return col("status").isNotNull() & col("status").isin(*STATUSES)


def normalize_status(transactions: DataFrame) -> DataFrame:
    """Lower-case and strip the status. Stripping is costly, so the usual values skip it."""
    lowered = lower("status")
    status = when(lowered.isin(*STATUSES), lowered).otherwise(normalize(col("status")))
    return transactions.withColumn("status", status)


def deduplicate_feed(
    raw: DataFrame, feed: Feed, partitions: int | None = None
) -> DataFrame:
    """The first delivered record of each id, with its load time as ``_ingested_at``.

    Users and transactions come partitioned by the id that they are joined on. Details stay put.
    For a join in a given number of ``partitions`` so do many users, as salting moves them again.
    """
    if feed is DETAILS or (feed is USERS and partitions and is_large(raw)):
        first = deduplicate_with_minimal_shuffle(raw, feed.key)
    elif partitions:
        first = repartition_and_deduplicate(raw, feed.key, partitions)
    else:
        first = deduplicate_by_key(raw, feed.key)
    return first.drop("row_no").withColumnRenamed("ingested_at", "_ingested_at")


def valid_transactions(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """The first records that have a positive amount and, once normalized, an allowed status."""
    first = deduplicate_feed(normalize_status(raw), TRANSACTIONS, partitions)
    return first.filter(has_valid_amount() & has_valid_status())


def find_hot_users(transactions: DataFrame) -> HotKeys | None:
    """The users with so many of the stored transactions that a join must split them."""
    return find_hot_keys(transactions, USERS.key, spread_by=TRANSACTIONS.key)


def find_hot_transactions(details: DataFrame) -> HotKeys | None:
    """The transaction ids, often placeholders, with so many details that a join must split them."""
    return find_hot_keys(details, TRANSACTIONS.key, spread_by=DETAILS.key)


def find_hot_users_by_details(
    transactions: DataFrame, busy: HotKeys | None
) -> HotKeys | None:
    """The users with very many details: through many transactions, or through ``busy`` ones.

    Unless some are busy, a transaction's details all get the same salt.
    """
    users = find_hot_users(transactions)
    salts = Counter(users.salts if users else {})
    if busy:
        theirs = transactions.filter(col(busy.key).isin(list(busy.salts)))
        order = ["row_no"] if "row_no" in theirs.columns else [USERS.key]
        for row in (
            deduplicate_by_key(theirs, busy.key, order)
            .select(busy.key, USERS.key)
            .collect()
        ):
            salts[row.user_id] += busy.salts[row.transaction_id]
    spread_by = DETAILS.key if busy else TRANSACTIONS.key
    return HotKeys(USERS.key, salts, spread_by) if salts else None


def join_users(
    transactions: DataFrame, payers: DataFrame, hot: HotKeys | None
) -> DataFrame:
    """Keep the transactions of known users, add those users' other columns and parse the time.

    ``payers`` has one row per ``user_id``. A parse error names the matched user, so the optimizer
    cannot move the parse below the join, where the text of a discarded row could fail the job.
    """
    payer = parent_key("user_id")
    return (
        join_parent_keep_keys(transactions, payers, ["user_id"], hot=hot)
        .withColumn("created_at", parse_timestamp(col("created_at"), col(payer)))
        .drop(payer)
    )


def normalize_details(details: DataFrame) -> DataFrame:
    """Lower-case method and channel, without stripping or checking them, and null NaN latencies."""
    normal = {
        "payment_method": lower("payment_method"),
        "channel": lower("channel"),
        "processing_time_ms": nan_to_null(col("processing_time_ms")),
    }
    return details.withColumns(
        {name: normal[name] for name in details.columns if name in normal}
    )


def clean_users(raw: DataFrame) -> DataFrame:
    """Silver users, with the sign-up text as a timestamp."""
    signed_up = parse_timestamp(col("created_at"), col("user_id"))
    return deduplicate_feed(raw, USERS).withColumn("created_at", signed_up)


def clean_transactions(raw: DataFrame, users: DataFrame) -> DataFrame:
    """Silver transactions. Cleaning drops no user id, so ``users`` may be raw or Silver.

    An orphan's text is never parsed, so it cannot fail the job wherever filters are moved to.
    """
    flagged = flag_orphans(
        valid_transactions(raw), raw, users, USERS.key, find_hot_users(raw)
    )
    paid_at = parse_timestamp(
        when(~col(ORPHAN_COLUMN), col("created_at")), col(USERS.key)
    )
    return (
        flagged.filter(~col(ORPHAN_COLUMN))
        .withColumn("created_at", paid_at)
        .drop(ORPHAN_COLUMN)
    )


def clean_details(raw: DataFrame, transactions: DataFrame) -> DataFrame:
    """Silver details, given the Silver transactions: a rejected one takes its details along."""
    first = deduplicate_feed(raw, DETAILS)
    busy = find_hot_transactions(raw)
    return normalize_details(
        semi_join_stored_parent(first, transactions, TRANSACTIONS.key, busy)
    )


def build_silver(raw: Layer, folder: str) -> Layer:
    """Replace the three Silver tables, each checked against its stored parent, and return them.

    Transactions and details share their buckets, so joining them later needs no shuffle.
    """
    buckets = max(bucket_count(raw.transactions), bucket_count(raw.details))

    def store(rows: DataFrame, feed: Feed) -> DataFrame:
        return write_bucketed(rows, f"{folder}/{feed.name}", TRANSACTIONS.key, buckets)

    users = write_table(clean_users(raw.users), f"{folder}/{USERS.name}")
    transactions = store(clean_transactions(raw.transactions, users), TRANSACTIONS)
    return Layer(
        users, transactions, store(clean_details(raw.details, transactions), DETAILS)
    )


def filter_payments(transactions: DataFrame) -> DataFrame:
    """Payments: the Silver transactions that have both ids and a time."""
    return transactions.filter(
        isnotnull("transaction_id") & isnotnull("user_id") & isnotnull("created_at")
    )


def build_payments(raw: Layer) -> DataFrame:
    """The payments in raw feeds, without storing Silver."""
    valid = valid_transactions(raw.transactions)
    known = raw.users.select("user_id").distinct()
    return join_users(filter_payments(valid), known, find_hot_users(raw.transactions))


def build_routed_payments(raw: Layer) -> DataFrame:
    """The same payments ``with_first_detail``, added while they are still partitioned by id."""
    routed = with_first_detail(
        filter_payments(valid_transactions(raw.transactions)), raw.details
    )
    known = raw.users.select("user_id").distinct()
    return join_users(routed, known, find_hot_users(raw.transactions))


def with_first_detail(payments: DataFrame, raw_details: DataFrame) -> DataFrame:
    """Add the method and channel of each payment's first detail, null if it has none."""
    first = deduplicate_by_key(
        deduplicate_with_minimal_shuffle(raw_details, DETAILS.key), "transaction_id"
    )
    routes = normalize_details(first).select(
        "transaction_id", "payment_method", "channel"
    )
    return payments.join(routes, "transaction_id", "left")
