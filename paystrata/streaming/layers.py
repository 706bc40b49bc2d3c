"""Streaming jobs for Bronze, Silver transactions and facts, matching the batch jobs' results."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.joins import ORPHAN_COLUMN, flag_orphans, join_parent
from paystrata.operators.live import IncrementalDeduplicator
from paystrata.operators.skew import find_hot_keys
from paystrata.plans import bronze, gold, incremental, silver
from paystrata.session import run_concurrently
from paystrata.sources.changelog import BATCH
from paystrata.sources.csv_files import SOURCE_FILE, describe_files, file_entries
from paystrata.sources.delivery import Delivery
from paystrata.sources.feeds import (
    DETAILS,
    FEEDS,
    TRANSACTIONS,
    USERS,
    Feed,
    Layer,
    create_empty_feed,
)
from paystrata.sources.files import make_folder
from paystrata.sources.parquet import materialize, read_table, write_table
from paystrata.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class BronzeStream:
    """Ingests a delivery's CSV files into Bronze as they arrive, with exactly-once semantics.

    Each batch overwrites its own partition of a Bronze table, so replays are idempotent.
    Unless the delivery is already numbered, ``row_no`` continues from the previous batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        delivery: Delivery,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
        **options: str,
    ) -> list[StreamingQuery]:
        """Start or resume one query per feed. ``options`` are passed to the file source."""

        def start_query(feed: Feed) -> StreamingQuery:
            reader = self.spark.readStream.options(recursiveFileLookup=True, **options)
            return (
                file_entries(
                    reader.load(delivery.pattern(feed), "binaryFile", _FILE_SCHEMA)
                )
                .writeStream.foreachBatch(partial(self._land, delivery, feed))
                .option("checkpointLocation", f"{self.folder}/checkpoint/{feed.name}")
                .trigger(**trigger)
                .start()
            )

        return [start_query(feed) for feed in FEEDS]

    def result(self) -> Layer:
        """Read the three Bronze tables."""

        def read_bronze_table(feed: Feed) -> DataFrame:
            template = create_empty_feed(self.spark, feed).drop("ingested_at")
            schema = bronze.stamp_ingestion(template).schema.add(SOURCE_FILE, "string")
            make_folder(self.spark, f"{self.folder}/{feed.name}")
            return read_table(
                self.spark, f"{self.folder}/{feed.name}", schema.add("batch", "long")
            )

        return Layer(*map(read_bronze_table, FEEDS))

    def _land(
        self, delivery: Delivery, feed: Feed, entries: DataFrame, batch_id: int
    ) -> None:
        def write_partition(df: DataFrame) -> DataFrame:
            return write_table(
                bronze.stamp_ingestion(df), self._partition(feed, batch_id)
            )

        files = describe_files(entries)
        start_row_no = 0 if delivery.numbered else self._next_row_no(feed, batch_id)
        bronze.load_records(
            self.spark,
            delivery,
            feed,
            files,
            write_partition,
            start_row_no,
            extras=False,
        )

    def _next_row_no(self, feed: Feed, batch_id: int) -> int:
        for previous_batch_id in reversed(range(batch_id)):
            batch_df = read_table(
                self.spark, self._partition(feed, previous_batch_id), "row_no bigint"
            )
            max_row_no = batch_df.agg(F.max("row_no")).first()[0]
            if max_row_no is not None:
                return max_row_no + 1
        return 0

    def _partition(self, feed: Feed, batch_id: int) -> str:
        return f"{self.folder}/{feed.name}/batch={batch_id}"


class SilverStream(StreamJob):
    """Cleans streaming transactions and validates them against a static raw users table.

    The state table holds the first record per transaction ID. Records marked ``accepted`` form
    Silver; rejected records are retained so that later duplicates are still dropped.
    """

    user_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        profiles = gold.select_user_profiles(silver.deduplicate_feed(users, USERS))
        self._payers = materialize(
            profiles.select(USERS.key, *self.user_columns), "payers"
        )
        self.transactions = IncrementalDeduplicator(
            f"{folder}/transactions",
            create_empty_feed(spark, TRANSACTIONS),
            TRANSACTIONS.key,
            self._judged,
        )

    def update(self, batch_id: int, transactions: DataFrame) -> None:
        self.transactions.update(batch_id, transactions)

    def result(self) -> DataFrame:
        incremental.require_valid_timestamps(self.transactions)
        return self.stored().drop(BATCH)

    def stored(self) -> DataFrame:
        """Return the output rows without checking for unparseable timestamps."""
        return incremental.accepted(self.transactions.current()).drop(
            "transaction_date"
        )

    def _judged(self, raw_df: DataFrame) -> DataFrame:
        validated_df = incremental.validate_transactions(raw_df)
        hot_keys = find_hot_keys(raw_df, USERS.key, spread_by="row_no")
        flagged_df = flag_orphans(
            validated_df, raw_df, self._payers, USERS.key, hot_keys
        )
        return flagged_df.withColumn(
            "accepted", col("accepted") & ~col(ORPHAN_COLUMN)
        ).drop(ORPHAN_COLUMN)


class FactStream(SilverStream):
    """Joins streaming transactions and details into facts, regardless of arrival order.

    User names and emails are joined last to avoid storing or shuffling them with the transactions.
    """

    feeds = (TRANSACTIONS, DETAILS)
    user_columns = ("user_name", "user_email")

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder, users)
        self.details = incremental.build_incremental_details(spark, folder)
        self.facts = incremental.build_incremental_facts(
            folder, self.details, self.transactions, self._named
        )

    def update(
        self, batch_id: int, transactions: DataFrame, details: DataFrame
    ) -> None:
        run_concurrently(
            self.spark,
            partial(super().update, batch_id, transactions),
            partial(self.details.update, batch_id, details),
        )
        self.facts.update(batch_id)

    def stored(self) -> DataFrame:
        return self.facts.current().select(*gold.FACT_COLUMNS)

    def _named(self, facts: DataFrame, transactions: DataFrame) -> DataFrame:
        hot_keys = find_hot_keys(transactions, USERS.key, spread_by=DETAILS.key)
        return join_parent(facts, self._payers, [USERS.key], hot=hot_keys)
