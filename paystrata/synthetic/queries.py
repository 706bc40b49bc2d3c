"""Data generation, sampling and defect injection queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.operators.reshape import union_labelled
from paystrata.operators.sampling import sample_rows
from paystrata.plans.gold import METHOD_CHANNEL_KEYS
from paystrata.plans.inputs import read_payments
from paystrata.sources.feeds import (
    CHANNELS,
    DETAILS,
    PAYMENT_METHODS,
    TRANSACTIONS,
    USERS,
    read_raw,
    read_raw_feed,
)
from paystrata.sources.files import create_scratch_folder
from paystrata.synthetic import defects, extracts, generator

SEED = 42
TRANSACTIONS_PER_USER = 10
AUDIT_SAMPLE_ROWS = 1_000
EXTRACT_FRACTION = 0.1


def sample_exact_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 raw transaction rows for auditing. The sample is reproducible with MD5 alone."""
    transactions = read_raw_feed(spark, data_dir, TRANSACTIONS)
    sample = sample_rows(transactions, "row_no", AUDIT_SAMPLE_ROWS, SEED, "audit")
    return sample.select("row_no", "position", *TRANSACTIONS.columns)


def sample_users_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a 10% sample of users, with their transactions and details, as a development dataset.

    No cleaning is applied. Returns the table name, row number and ID of each extracted row. The
    extract is temporary unless ``output_dir`` is set.
    """
    folder = output_dir or create_scratch_folder(spark, "extract")
    extract = extracts.extract_users(
        read_raw(spark, data_dir), EXTRACT_FRACTION, SEED, folder
    )
    records = {
        feed.name: df.select("row_no", col(feed.key).alias("record_id"))
        for feed, df in extract.by_feed()
    }
    return union_labelled(records, "table_name")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw details with 1% of latencies set to null to simulate a lossy feed."""
    details = read_raw_feed(spark, data_dir, DETAILS).drop("ingested_at")
    fraction = defects.Defects().null_latency_share
    return defects.inject_nulls(details, "processing_time_ms", fraction, SEED)


def inject_transaction_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject 10 negated amounts, 15 orphans and 8 duplicates to test raw transaction cleaning."""
    transactions = read_raw_feed(spark, data_dir, TRANSACTIONS)
    with_defects = defects.spoil_transactions(transactions, defects.Defects(), SEED)
    return with_defects.select("row_no", "is_copy", *TRANSACTIONS.columns)


def masked_test_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with masked IDs, timestamps and amounts for non-production use.

    Ordering and patterns are preserved, so the data is masked but not anonymized.
    """
    return extracts.mask_payments(read_payments(spark, data_dir))
