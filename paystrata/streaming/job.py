"""Base class and helpers for streaming jobs over the raw feeds."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from paystrata.operators.reshape import union_labelled
from paystrata.sources.feeds import TRANSACTIONS, Feed

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}


def read_feed_stream(
    spark: SparkSession, input_dir: str, feed: Feed, **options: str
) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive under ``<input_dir>/<feed>``."""
    reader = spark.readStream.schema(feed.raw_schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(f"{input_dir}/{feed.name}")


class StreamJob(ABC):
    """Incrementally updates the tables in ``folder`` from one or more feeds.

    Spark's checkpoint tracks the files in each micro-batch and replays interrupted batches.
    Table writes are idempotent per batch ID, so together they provide exactly-once semantics.
    """

    feeds: tuple[Feed, ...] = (TRANSACTIONS,)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def update(self, batch_id: int, *feed_dfs: DataFrame) -> None:
        """Process one micro-batch, given a raw DataFrame for each of the job's ``feeds``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output table."""

    def start(
        self,
        input_dir: str,
        trigger: Mapping[str, object] = AVAILABLE_NOW_TRIGGER,
        **options: str,
    ) -> StreamingQuery:
        """Start or resume the query with file source ``options`` such as ``maxBytesPerTrigger``."""
        streams = {
            feed.name: read_feed_stream(self.spark, input_dir, feed, **options)
            for feed in self.feeds
        }
        return (
            union_labelled(streams, "feed")
            .writeStream.foreachBatch(self._split_and_update)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _split_and_update(self, batch_df: DataFrame, batch_id: int) -> None:
        feed_dfs = (
            batch_df.filter(col("feed") == feed.name).select(*feed.raw_columns)
            for feed in self.feeds
        )
        self.update(batch_id, *feed_dfs)
