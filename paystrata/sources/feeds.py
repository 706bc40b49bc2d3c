"""The three payment feeds: users 1:N transactions 1:N details.

Besides its business columns, each raw row has ``row_no``, a unique sequence number in delivery
order, and ``ingested_at``, its load timestamp. Only these two are reliable: any other value may be
null, duplicated, misspelled or an orphaned foreign key.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.files import exists
from paystrata.sources.parquet import empty_table, read_table

# Expected values. Cleaning does not enforce them, so other values also occur.
PAYMENT_METHODS = ("card", "pse", "cash", "wallet", "bank_transfer")
CHANNELS = ("web", "mobile", "api")


@dataclass(frozen=True)
class Feed:
    """A feed's name, raw table, key column and business columns with their types."""

    name: str
    raw_table: str
    key: str
    columns: Mapping[str, str]

    @property
    def raw_columns(self) -> dict[str, str]:
        return {"row_no": "bigint", **self.columns, "ingested_at": "timestamp_ntz"}

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.raw_columns.items()
        )


USERS = Feed(
    name="users",
    raw_table="raw_users",
    key="user_id",
    columns={
        "user_id": "string",
        "name": "string",
        "email": "string",
        "created_at": "string",
    },
)
TRANSACTIONS = Feed(
    name="transactions",
    raw_table="raw_transactions",
    key="transaction_id",
    columns={
        "transaction_id": "string",
        "user_id": "string",
        "amount": "double",
        "status": "string",
        "created_at": "string",
    },
)
DETAILS = Feed(
    name="transaction_details",
    raw_table="raw_details",
    key="detail_id",
    columns={
        "detail_id": "string",
        "transaction_id": "string",
        "payment_method": "string",
        "channel": "string",
        "processing_time_ms": "double",
    },
)
FEEDS = (USERS, TRANSACTIONS, DETAILS)


class Layer(NamedTuple):
    """One DataFrame per feed, all from the same layer: raw, Bronze or Silver."""

    users: DataFrame
    transactions: DataFrame
    details: DataFrame

    def by_feed(self) -> Iterator[tuple[Feed, DataFrame]]:
        return zip(FEEDS, self)

    def by_name(self) -> dict[str, DataFrame]:
        return {feed.name: df for feed, df in self.by_feed()}


def create_empty_feed(spark: SparkSession, feed: Feed) -> DataFrame:
    """Create an empty DataFrame with the feed's raw schema."""
    return empty_table(spark, feed.raw_schema)


def read_layer(spark: SparkSession, layer_dir: str) -> Layer:
    """Read a stored Bronze or Silver layer."""
    return Layer(*(read_table(spark, f"{layer_dir}/{feed.name}") for feed in FEEDS))


def read_raw_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw rows from a directory of ``raw_*.parquet`` tables or Bronze tables."""
    bronze_path = f"{data_dir}/{feed.name}"
    if exists(spark, bronze_path):
        bronze_df = read_table(spark, bronze_path).withColumnRenamed(
            "_ingested_at", "ingested_at"
        )
        return bronze_df.select(*feed.raw_columns)
    return read_table(spark, f"{data_dir}/{feed.raw_table}.parquet", feed.raw_schema)


def read_raw(spark: SparkSession, data_dir: str) -> Layer:
    """Read the raw rows of all three feeds."""
    return Layer(*(read_raw_feed(spark, data_dir, feed) for feed in FEEDS))
