"""Streaming monitors over raw records, without cleaning or deduplication."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    unix_date,
    when,
)

from paystrata.operators.joins import flag_parent_exists, join_parent, semi_join_parent
from paystrata.operators.live import IncrementalCounts
from paystrata.operators.lookups import (
    prefilter_by_values,
    split_by_key_bitmap,
    prefilter_by_key_bitmap,
)
from paystrata.operators.skew import find_hot_keys
from paystrata.plans.silver import has_valid_amount, has_valid_status, normalize_status
from paystrata.sources.changelog import BATCH, ChangeLog, as_inserts, as_deletes
from paystrata.sources.feeds import DETAILS, TRANSACTIONS, create_empty_feed
from paystrata.sources.parquet import materialize
from paystrata.streaming.job import StreamJob
from paystrata.tuning import is_large

MATCH_WINDOW = timedelta(hours=24)

_ARRIVAL_KEYS = ("load_date", "transaction_id")
_PERIOD_DAYS = 32


def _with_load_date(df: DataFrame) -> DataFrame:
    return df.withColumn("load_date", col("ingested_at").cast("date"))


class QualityMonitor(StreamJob):
    """Counts transaction rule violations per load date, using a static snapshot of raw users."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder)
        self._users = materialize(users.select("user_id").distinct(), "user-ids")
        empty_counts = self._violations(create_empty_feed(spark, TRANSACTIONS))
        self.days = IncrementalCounts(f"{folder}/days", empty_counts, ["load_date"])

    def update(self, batch_id: int, transactions: DataFrame) -> None:
        self.days.update(batch_id, self._violations(transactions))

    def result(self) -> DataFrame:
        violation_rate = col("bad_records") / col("records")
        return self.days.current().drop(BATCH).withColumn("bad_share", violation_rate)

    def _violations(self, transactions: DataFrame) -> DataFrame:
        """Count violations per load date, pre-aggregating to avoid per-row lookups of hot users."""
        grouped_counts = (
            normalize_status(_with_load_date(transactions))
            .groupBy(
                "load_date",
                "user_id",
                has_valid_amount().alias("amount_ok"),
                has_valid_status().alias("status_ok"),
            )
            .count()
        )
        amount_ok, status_ok, user_ok = map(col, ("amount_ok", "status_ok", "user_ok"))
        metric_conditions = {
            "records": lit(True),
            "bad_amount": ~amount_ok,
            "bad_status": ~status_ok,
            "unknown_user": ~user_ok,
            "bad_records": ~(amount_ok & status_ok & user_ok),
        }
        matched_users = semi_join_parent(self._users, transactions, "user_id")
        return (
            flag_parent_exists(grouped_counts, matched_users, "user_id", "user_ok")
            .groupBy("load_date")
            .agg(
                *(
                    F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                    for name, condition in metric_conditions.items()
                )
            )
        )


class UnmatchedMonitor(StreamJob):
    """Tracks transaction records with no detail ingested within 24 hours before or after them.

    An unmatched record is inserted on arrival and deleted when a matching detail is read, however
    late. Detail state is stored as spans: the min and max ingestion time per transaction and day.
    This is enough to determine every match, and each record joins to a few spans rather than to
    every detail with its ID.
    """

    feeds = (TRANSACTIONS, DETAILS)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        empty_spans = _detail_spans(create_empty_feed(spark, DETAILS))
        empty_records = _records(create_empty_feed(spark, TRANSACTIONS))
        self.spans = ChangeLog(f"{folder}/detail_spans", empty_spans, _ARRIVAL_KEYS)
        self.unmatched = ChangeLog(
            f"{folder}/unmatched", empty_records, ["load_date", "row_no"]
        )

    def update(
        self, batch_id: int, transactions: DataFrame, details: DataFrame
    ) -> None:
        self.spans.commit(batch_id, as_inserts(_detail_spans(details), batch_id))
        new_spans = self.spans.changes(batch_id)
        new_records = _records(transactions)
        spans = prefilter_by_values(
            self.spans.current(), _explode_adjacent_days(new_records), "load_date"
        )
        pending = prefilter_by_values(
            self.unmatched.kept(batch_id),
            _explode_adjacent_days(new_spans),
            "load_date",
        )
        unmatched = _find_unmatched_records(new_records, spans)
        matched = _join_spans(
            prefilter_by_key_bitmap(pending, new_spans, ["transaction_id"]),
            new_spans,
            "left_semi",
        )
        self.unmatched.commit(
            batch_id, as_inserts(unmatched, batch_id).unionByName(as_deletes(matched))
        )

    def result(self) -> DataFrame:
        return self.unmatched.current().drop("load_date", BATCH)


def _records(transactions: DataFrame) -> DataFrame:
    keyed_transactions = transactions.filter(isnotnull("transaction_id"))
    return _with_load_date(
        keyed_transactions.select("row_no", "transaction_id", "user_id", "ingested_at")
    )


def _detail_spans(details: DataFrame) -> DataFrame:
    keyed_details = _with_load_date(details.filter(isnotnull("transaction_id")))
    return _aggregate_daily_spans(keyed_details, "ingested_at", "ingested_at")


def _aggregate_daily_spans(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy(*_ARRIVAL_KEYS).agg(
        F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")
    )


def _explode_adjacent_days(df: DataFrame) -> DataFrame:
    day = col("load_date")
    return df.withColumn("load_date", explode(array(day - 1, day, day + 1)))


def _find_unmatched_records(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Return records with no matching span. For large inputs, shuffle only candidate matches."""
    candidate_spans = prefilter_by_key_bitmap(spans, records, ["transaction_id"])
    if not is_large(records):
        return _join_spans(records, candidate_spans, "left_anti")
    candidates, unmatched = split_by_key_bitmap(records, spans, ["transaction_id"])
    return _join_spans(candidates, candidate_spans, "left_anti").unionByName(unmatched)


def _join_spans(records: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join records to the spans within the match window.

    A span is shorter than a day, so it matches any time from a day before it to a day after it.
    The range join is keyed on ID and period, so only spans near a period boundary are replicated.
    Each batch adds its own span for a day; these are merged first if the records have hot keys.
    """

    def period_index(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / _PERIOD_DAYS)

    hot_keys = find_hot_keys(records, "transaction_id", spread_by="row_no")
    if hot_keys:
        spans = _aggregate_daily_spans(spans, "first_at", "last_at")
    window_start = col("first_at") - MATCH_WINDOW
    window_end = col("last_at") + MATCH_WINDOW
    periods = explode(
        sequence(period_index(window_start), period_index(window_end))
    ).alias("period")
    binned_spans = spans.select("transaction_id", "first_at", "last_at", periods)
    binned_records = records.withColumn("period", period_index(col("ingested_at")))
    in_window = col("ingested_at").between(window_start, window_end)
    join_keys = ["transaction_id", "period"]
    return join_parent(
        binned_records, binned_spans, join_keys, how, also=in_window, hot=hot_keys
    ).drop("period")
