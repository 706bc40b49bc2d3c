"""Incrementally maintained fact and KPI tables.

After every load, each table matches a full refresh over all rows received so far. A row that arrives
before its parent stays pending until the parent arrives, and a record with a lower ``row_no``
replaces the stored one regardless of arrival order.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, to_date, when

from paystrata.functions.dates import read_timestamp
from paystrata.functions.money import money_sum
from paystrata.operators.live import (
    JoinTransform,
    IncrementalDeduplicator,
    IncrementalAggregate,
    IncrementalJoin,
)
from paystrata.plans import gold, silver
from paystrata.session import run_concurrently
from paystrata.sources.changelog import BATCH, ChangeLog
from paystrata.sources.feeds import (
    DETAILS,
    TRANSACTIONS,
    USERS,
    Layer,
    create_empty_feed,
)

_LOAD_TIMES = ("ingested_at", "_ingested_at")


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Clean every row, and flag those with a valid amount and status as ``accepted``.

    Rejected rows are retained because a rejected first record still wins deduplication for its id.
    An unparseable timestamp must not fail a load, since its row may be replaced later; the raw
    value is kept in ``unreadable_time``. That column is null in all other rows, so Parquet's
    null-count statistics make it cheap to search.
    """
    invalid_timestamp = when(
        col("accepted") & isnull("created_at"), col("unreadable_time")
    )
    return (
        silver.normalize_status(raw)
        .withColumnRenamed("ingested_at", "_ingested_at")
        .withColumns(
            {
                "accepted": silver.has_valid_amount() & silver.has_valid_status(),
                "unreadable_time": col("created_at"),
                "created_at": read_timestamp(col("created_at")),
            }
        )
        .withColumns(
            {
                "unreadable_time": invalid_timestamp,
                "transaction_date": to_date("created_at"),
            }
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the validated transactions that qualify for Silver."""
    return validated.filter("accepted").drop("row_no", "accepted", "unreadable_time")


def require_valid_timestamps(transactions: ChangeLog) -> None:
    """Raise ``ValueError`` if a current, accepted transaction has an unparseable timestamp."""
    invalid_rows = transactions.current().filter(
        "accepted AND unreadable_time IS NOT NULL"
    )
    row = invalid_rows.orderBy("transaction_id").first()
    if row:
        raise ValueError(
            f"'{row.unreadable_time}' in a record of {row.user_id} is not a date"
        )


def build_incremental_details(
    spark: SparkSession, base_dir: str, unused: Sequence[str] = ()
) -> IncrementalDeduplicator:
    """Build an incremental table of each detail's first raw record, without the ``unused`` columns."""
    template = create_empty_feed(spark, DETAILS)
    return IncrementalDeduplicator(
        f"{base_dir}/details", template, DETAILS.key, lambda df: df.drop(*unused)
    )


def build_incremental_facts(
    base_dir: str,
    details: ChangeLog,
    transactions: ChangeLog,
    extend: JoinTransform | None = None,
    unused: Sequence[str] = (),
) -> IncrementalJoin:
    """Build the incremental fact table.

    A fact's ``_batch`` is the batch in which the last of its three source rows arrived. The
    ``unused`` columns are dropped before the join.
    """
    drop_cols = ("row_no", "ingested_at", *unused)
    return IncrementalJoin(
        f"{base_dir}/facts",
        details,
        transactions,
        prepare_child=lambda df: silver.normalize_details(df).drop(*drop_cols),
        prepare_parent=lambda df: gold.linked(accepted(df)).drop(*drop_cols),
        sort_by=["transaction_date"],
        extend=extend,
    )


class IncrementalKpis(ABC):
    """A KPI table stored in ``base_dir`` with its upstream deduplicated records and facts.

    The optimizer cannot prune columns across stored tables, so ``unused`` lists those that the
    aggregates never read. They are neither shuffled nor stored with the facts.
    """

    unused: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self._users = IncrementalDeduplicator(
            f"{base_dir}/users",
            create_empty_feed(spark, USERS),
            USERS.key,
            _select_user_ids,
        )
        self._records = IncrementalDeduplicator(
            f"{base_dir}/first_transactions",
            create_empty_feed(spark, TRANSACTIONS),
            TRANSACTIONS.key,
            lambda df: validate_transactions(df).drop(*set(self.unused) - {USERS.key}),
        )
        self._transactions = IncrementalJoin(
            f"{base_dir}/transactions",
            self._records,
            self._users,
            prepare_child=lambda df: df.filter("accepted").drop(
                "row_no", "transaction_date"
            ),
            prepare_parent=lambda df: df.drop("row_no"),
        )
        self._details = build_incremental_details(spark, base_dir, self.unused)
        self._facts = build_incremental_facts(
            base_dir, self._details, self._transactions, unused=self.unused
        )
        self._summaries = self.summaries(base_dir, self._facts)

    @abstractmethod
    def summaries(self, base_dir: str, facts: ChangeLog) -> list[IncrementalAggregate]:
        """Return the aggregates built on the facts, in dependency order. The last is the result."""

    def apply(self, batch_id: int, raw: Layer) -> None:
        """Apply a batch of raw rows. Retrying or resuming the same ``batch_id`` is idempotent."""
        run_concurrently(
            self.spark,
            lambda: self._users.update(batch_id, raw.users),
            lambda: self._records.update(batch_id, raw.transactions),
            lambda: self._details.update(batch_id, raw.details),
        )
        for table in (self._transactions, self._facts, *self._summaries):
            table.update(batch_id)

    def result(self) -> DataFrame:
        """Return the stored KPI table. ``last_load`` is the latest load among a row's facts."""
        require_valid_timestamps(self._transactions)
        return self._summaries[-1].current().drop(BATCH)


class DailyKpis(IncrementalKpis):
    """The daily KPI table. A load replaces only the days whose facts it changes."""

    unused = (*_LOAD_TIMES, *gold.METHOD_CHANNEL_KEYS, USERS.key, "transaction_at")

    def summaries(self, base_dir: str, facts: ChangeLog) -> list[IncrementalAggregate]:
        return [
            _build_incremental_measures(
                f"{base_dir}/days", facts, ["transaction_date"], *gold.DAY_MEASURES
            )
        ]


class UserKpis(IncrementalKpis):
    """Totals per user. A load updates only the users whose facts it changes.

    Totals are rolled up from per-user daily aggregates to avoid rescanning a hot user's past facts.
    A transaction belongs to a single day, so distinct counts are additive across days.
    """

    unused = (*_LOAD_TIMES, *gold.METHOD_CHANNEL_KEYS, "processing_time_ms")

    def summaries(self, base_dir: str, facts: ChangeLog) -> list[IncrementalAggregate]:
        user_days = _build_incremental_measures(
            f"{base_dir}/user_days",
            facts,
            ["user_id", "transaction_date"],
            "total_transactions",
            "total_amount",
            "revenue",
            "success_facts",
            "first_transaction_at",
            "last_transaction_at",
        )
        return [
            user_days,
            IncrementalAggregate(
                f"{base_dir}/totals", user_days, ["user_id"], _roll_up_user_days
            ),
        ]


def _select_user_ids(users: DataFrame) -> DataFrame:
    return users.select("row_no", USERS.key)


def _build_incremental_measures(
    path: str, facts: ChangeLog, group_keys: list[str], *measure_names: str
) -> IncrementalAggregate:
    def aggregate(df: DataFrame) -> DataFrame:
        last_load = F.max(BATCH).cast("int").alias("last_load")
        return df.groupBy(group_keys).agg(*gold.measures(*measure_names), last_load)

    return IncrementalAggregate(path, facts, group_keys, aggregate)


def _roll_up_user_days(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("user_id").agg(
        F.sum("total_transactions").alias("total_transactions"),
        money_sum(col("total_amount")).alias("total_amount"),
        money_sum(col("revenue")).alias("revenue"),
        (F.sum("success_facts") / F.sum("total_transactions")).alias("success_rate"),
        F.min("first_transaction_at").alias("first_transaction_at"),
        F.max("last_transaction_at").alias("last_transaction_at"),
        F.max("last_load").alias("last_load"),
    )
