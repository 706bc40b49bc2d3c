"""Cleaned inputs for analytics jobs, derived directly from raw tables."""

from pyspark.sql import DataFrame, SparkSession

from paystrata.plans import gold, publishing, silver
from paystrata.plans.refresh import Lake
from paystrata.sources.feeds import read_raw
from paystrata.sources.warehouse import Warehouse


def read_facts(
    spark: SparkSession, data_dir: str, keep_salt: bool = False
) -> DataFrame:
    """Return each clean detail joined to its transaction and user."""
    return gold.build_facts_from_raw(read_raw(spark, data_dir), keep_salt)


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transactions that have a transaction id, user id and timestamp."""
    return silver.build_payments(read_raw(spark, data_dir))


def read_routed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with the method and channel of their first detail."""
    return silver.build_routed_payments(read_raw(spark, data_dir))


def publish_to_scratch(spark: SparkSession, data_dir: str) -> Warehouse:
    """Publish Gold to a temporary directory for jobs that read the published tables."""
    warehouse = Lake.temporary(spark).warehouse(spark)
    publishing.publish(read_facts(spark, data_dir), warehouse)
    return warehouse
