"""Sampled or masked copies of production feeds."""

from datetime import timedelta
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from paystrata.functions.numbers import clamp, truncate
from paystrata.functions.text import capitalize, padded_id
from paystrata.operators.joins import join_parent, semi_join_parent
from paystrata.operators.ranking import rank_all
from paystrata.operators.sampling import sample_fraction_condition
from paystrata.operators.skew import find_hot_keys
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, USERS, Feed, Layer
from paystrata.sources.parquet import materialize, write_table

TIME_SHIFT = timedelta(days=364, hours=2, minutes=30)
AMOUNT_STEP = 1_000.0
MIN_AMOUNT = 5_000.0


def extract_users(raw: Layer, fraction: float, seed: int, folder: str) -> Layer:
    """Sample an exact fraction of user IDs, write all their raw records and return the extracts.

    The sampling predicate depends only on the user ID, so other users' transactions are
    filtered out during the scan, before any join.
    """

    def write_child_records(
        feed: Feed, df: DataFrame, parent: DataFrame, join_key: str
    ) -> DataFrame:
        children = semi_join_parent(
            df, parent, join_key, find_hot_keys(df, join_key, spread_by="row_no")
        )
        return write_table(
            children.filter(isnotnull(join_key)), f"{folder}/{feed.name}"
        )

    user_ids = materialize(raw.users.select(USERS.key).dropna().distinct(), "user-ids")
    is_sampled = isnotnull(USERS.key) & sample_fraction_condition(
        user_ids, USERS.key, fraction, seed, "users"
    )
    users = write_table(raw.users.filter(is_sampled), f"{folder}/{USERS.name}")
    transactions = write_child_records(
        TRANSACTIONS, raw.transactions.filter(is_sampled), users, USERS.key
    )
    details = write_child_records(DETAILS, raw.details, transactions, TRANSACTIONS.key)
    return Layer(users, transactions, details)


def mask_payments(payments: DataFrame) -> DataFrame:
    """Mask payments with sequential surrogate IDs, shifted timestamps and binned amounts."""
    ranked = rank_all(
        payments.select(*TRANSACTIONS.columns), ["created_at", "transaction_id"]
    )
    user_id_mapping = rank_all(ranked.select("user_id").distinct(), ["user_id"]).select(
        "user_id", padded_id("U", col("position"), 5).alias("alias")
    )
    hot_keys = find_hot_keys(ranked, "user_id", spread_by="position")
    return join_parent(ranked, user_id_mapping, ["user_id"], hot=hot_keys).select(
        padded_id("T", col("position"), 7).alias("transaction_id"),
        col("alias").alias("user_id"),
        clamp(truncate(col("amount"), AMOUNT_STEP), MIN_AMOUNT, inf).alias("amount"),
        capitalize(col("status")).alias("status"),
        (col("created_at") + TIME_SHIFT).alias("created_at"),
    )
