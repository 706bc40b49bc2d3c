"""SCD Type 2 history of user names and emails. Silver keeps only each user's first record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
)

from paystrata.functions.money import money_sum
from paystrata.operators.joins import join_parent
from paystrata.operators.ranking import rank_all, running_maximum
from paystrata.operators.reshape import union_all
from paystrata.plans.silver import succeeded
from paystrata.sources.parquet import materialize

_VERSION_KEY = ["user_id", "version"]


def user_versions(raw_users: DataFrame) -> DataFrame:
    """Return one row per version of a user's name and email, with its validity interval.

    A version starts at the running maximum of the user's ingestion times, so versions never
    overlap. One id may have most rows, so all steps use distributed sorts or joins on unique keys
    to avoid skew.
    """
    records = rank_all(raw_users.filter(isnotnull("user_id")), ["user_id", "row_no"])
    profile = struct("user_id", "name", "email")
    prev_profiles = records.select(
        (col("position") + 1).alias("position"), profile.alias("previous")
    )
    is_new_version = ~profile.eqNullSafe(col("previous"))
    records = records.join(prev_profiles, "position", "left").select(
        "user_id",
        "row_no",
        "name",
        "email",
        "ingested_at",
        is_new_version.alias("opens"),
    )
    with_valid_from = running_maximum(
        records, "user_id", ["row_no"], "ingested_at", "valid_from"
    )
    versions = materialize(
        rank_all(with_valid_from.filter("opens"), ["user_id", "row_no"]), "versions"
    )

    first_positions = versions.groupBy("user_id").agg(F.min("position").alias("first"))
    next_versions = versions.select(
        "user_id",
        (col("position") - 1).alias("position"),
        col("valid_from").alias("valid_to"),
    )
    version_number = (col("position") - col("first") + 1).cast("int").alias("version")
    return (
        join_parent(versions, first_positions, ["user_id"])
        .join(next_versions, ["user_id", "position"], "left")
        .select("user_id", version_number, "name", "email", "valid_from", "valid_to")
    )


def add_payment_totals(versions: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``payments`` and ``revenue`` totals to each profile version.

    Payments that predate a user's first version are attributed to that version.
    """
    version_starts = versions.select(
        *_VERSION_KEY, col("valid_from").alias("created_at")
    )
    events = union_all(
        [version_starts, payments.select("user_id", "created_at", "amount", "status")]
    )
    events = materialize(events, "timeline")
    order_by = ["created_at", asc_nulls_last("version")]
    revenue = money_sum(col("amount"), where=succeeded())
    totals = (
        running_maximum(events, "user_id", order_by, "version", "in_force")
        .filter(isnull("version"))
        .groupBy("user_id", coalesce("in_force", lit(1)).alias("version"))
        .agg(count("*").alias("payments"), revenue.alias("revenue"))
    )
    return versions.join(totals, _VERSION_KEY, "left").fillna(
        0, ["payments", "revenue"]
    )
