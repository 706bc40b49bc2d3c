"""Streaming totals, alerts and sessions. Late or superseding rows correct earlier results."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lag,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from paystrata.functions.dates import HOUR, MINUTE, epoch_seconds, from_epoch_seconds
from paystrata.functions.money import money_sum
from paystrata.operators.live import IncrementalCounts, IncrementalAggregate
from paystrata.operators.lookups import (
    among,
    find_candidate_rows,
    prefilter_by_values,
    prefilter_by_key_bitmap,
)
from paystrata.plans import gold, incremental, silver
from paystrata.plans.silver import failed, succeeded
from paystrata.sources.changelog import BATCH, SIGN, ChangeLog, as_inserts, diff_rows
from paystrata.sources.feeds import DETAILS
from paystrata.sources.parquet import materialize, write_table
from paystrata.streaming.layers import SilverStream

ALERT_WINDOW_HOURS = 6
ALERT_MIN_FACTS = 5
ALERT_MIN_FAILURE_RATE = 0.3
SESSION_GAP = 30 * MINUTE

_DAY = "transaction_date"
_WINDOW_KEYS = ("window_start", "payment_method")
_SLOT_KEYS = (_DAY, "user_id", "slot")


class DailyTotalsStream(SilverStream):
    """Maintains daily payment counts, exact active user counts and revenue.

    Totals are stored per user and day, so counting a day's rows gives its active users. This avoids
    reshuffling the day's users for a distinct count when a payment arrives late.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder, users)
        self.user_days = IncrementalAggregate(
            f"{folder}/user_days",
            self.transactions,
            [_DAY, "user_id"],
            _aggregate_user_days,
            _filter_accepted_payments,
        )
        self.days = IncrementalAggregate(
            f"{folder}/days", self.user_days, [_DAY], _aggregate_daily_totals
        )

    def update(self, batch_id: int, transactions: DataFrame) -> None:
        super().update(batch_id, transactions)
        self.user_days.update(batch_id)
        self.days.update(batch_id)

    def stored(self) -> DataFrame:
        return self.days.current()


class FailureAlertStream(SilverStream):
    """Detects failure spikes per method over sliding six-hour windows. Raw details are static."""

    def __init__(
        self, spark: SparkSession, folder: str, users: DataFrame, details: DataFrame
    ):
        super().__init__(spark, folder, users)
        self._methods = materialize(
            silver.normalize_details(silver.deduplicate_feed(details, DETAILS))
            .filter(isnotnull("payment_method"))
            .groupBy("transaction_id", "payment_method")
            .agg(count("*").alias("details"))
            .sortWithinPartitions("transaction_id"),
            "methods",
        )
        empty_windows = self._window_increments(self.transactions.no_changes)
        self.windows = IncrementalCounts(
            f"{folder}/windows", empty_windows, _WINDOW_KEYS
        )

    def update(self, batch_id: int, transactions: DataFrame) -> None:
        super().update(batch_id, transactions)
        self.windows.update(
            batch_id, self._window_increments(self.transactions.changes(batch_id))
        )

    def stored(self) -> DataFrame:
        return _build_alerts(self.windows.current())

    def notices(self, batch_id: int) -> DataFrame:
        """Return the alerts a batch raised or retracted, distinguished by the ``raised`` flag."""
        alert_changes = _build_alerts(self.windows.changes(batch_id))
        net_changes = alert_changes.groupBy(*_WINDOW_KEYS).agg(F.sum(SIGN).alias(SIGN))
        return net_changes.filter(col(SIGN) != 0).select(
            *_WINDOW_KEYS, (col(SIGN) > 0).alias("raised")
        )

    def _window_increments(self, changes: DataFrame) -> DataFrame:
        """Compute per-window count deltas, pre-aggregating by hour so only counts are exploded."""
        hour = floor(epoch_seconds(col("created_at")) / HOUR)
        fact_delta = col("details") * col(SIGN)
        failure_delta = when(failed(), fact_delta).otherwise(0)
        start_hours = sequence(col("hour") - ALERT_WINDOW_HOURS + 1, col("hour"))
        return (
            _filter_accepted_payments(changes)
            .join(
                find_candidate_rows(self._methods, changes, "transaction_id"),
                "transaction_id",
            )
            .groupBy(hour.alias("hour"), "payment_method")
            .agg(
                F.sum(fact_delta).alias("facts"),
                F.sum(failure_delta).alias("failed_facts"),
            )
            .withColumn("first_hour", explode(start_hours))
            .withColumn("window_start", from_epoch_seconds(col("first_hour") * HOUR))
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.sum("facts").alias("facts"),
                F.sum("failed_facts").alias("failed_facts"),
            )
        )


class SessionStream(SilverStream):
    """Groups each user's payments into checkout sessions with a 30-minute inactivity gap.

    Payments in the same 30-minute slot always share a session, so sessions are built from per-slot
    aggregates: at most 48 per user per day, regardless of volume. Each batch recomputes only the
    sessions in or adjacent to a changed slot, and writes only those that differ.
    """

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        super().__init__(spark, folder, users)
        self.slots = IncrementalAggregate(
            f"{folder}/slots",
            self.transactions,
            _SLOT_KEYS,
            _aggregate_slots,
            _assign_payment_slots,
        )
        self.sessions = ChangeLog(
            f"{folder}/sessions",
            _sessionize(self.slots.empty),
            ["user_id", "session_start"],
        )

    def update(self, batch_id: int, transactions: DataFrame) -> None:
        super().update(batch_id, transactions)
        self.slots.update(batch_id)
        if not self.sessions.has(batch_id):
            self.sessions.commit(batch_id, self._session_changes(batch_id))

    def stored(self) -> DataFrame:
        return self.sessions.current()

    def _session_changes(self, batch_id: int) -> DataFrame:
        slot_changes = self.slots.changes(batch_id)
        stored_sessions = self.sessions.kept(batch_id)
        new_slots = slot_changes.filter(col(SIGN) > 0).drop(SIGN)
        if stored_sessions is self.sessions.empty:
            return as_inserts(_sessionize(new_slots), batch_id)

        def explode_slots(sessions: DataFrame, padding: int) -> DataFrame:
            slots = sequence(
                _slot_index("session_start") - padding,
                _slot_index("session_end") + padding,
            )
            return sessions.withColumn("slot", explode(slots))

        join_keys = ["user_id", "slot"]
        candidates = prefilter_by_values(stored_sessions, slot_changes, "user_id")
        affected = prefilter_by_key_bitmap(
            explode_slots(candidates, 1), slot_changes, join_keys
        ).join(slot_changes, join_keys, "left_semi")
        stale_sessions = write_table(
            affected.drop("slot").distinct(), f"{self.sessions.folder}/touched"
        )
        session_slots = explode_slots(stale_sessions, 0)
        session_dates = session_slots.select(
            to_date(from_epoch_seconds(col("slot") * SESSION_GAP)).alias(_DAY)
        )
        candidate_slots = self.slots.kept(batch_id).filter(among(session_dates, _DAY))
        old_slots = prefilter_by_key_bitmap(
            candidate_slots, session_slots, join_keys
        ).join(session_slots, join_keys, "left_semi")
        return diff_rows(
            stale_sessions, _sessionize(old_slots.unionByName(new_slots)), batch_id
        )


def _filter_accepted_payments(judged: DataFrame) -> DataFrame:
    return silver.filter_payments(incremental.accepted(judged))


def _aggregate_user_days(payments: DataFrame) -> DataFrame:
    return payments.groupBy(_DAY, "user_id").agg(
        count("*").alias("payments"),
        count_if(succeeded()).alias("successes"),
        *gold.measures("total_amount", "revenue"),
    )


def _aggregate_daily_totals(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy(_DAY).agg(
        F.sum("payments").alias("payments"),
        count("*").alias("active_users"),
        money_sum(col("total_amount")).alias("total_amount"),
        money_sum(col("revenue")).alias("revenue"),
        (F.sum("successes") / F.sum("payments")).alias("success_rate"),
    )


def _build_alerts(windows: DataFrame) -> DataFrame:
    failure_rate = col("failed_facts") / col("facts")
    alert_windows = windows.filter(
        (col("facts") >= ALERT_MIN_FACTS) & (failure_rate >= ALERT_MIN_FAILURE_RATE)
    )
    return alert_windows.select(
        "window_start",
        (col("window_start") + timedelta(hours=ALERT_WINDOW_HOURS)).alias("window_end"),
        *windows.drop("window_start", BATCH).columns,
        failure_rate.alias("failure_share"),
    )


def _slot_index(timestamp_col: str) -> Column:
    return floor(epoch_seconds(col(timestamp_col)) / SESSION_GAP)


def _assign_payment_slots(transactions: DataFrame) -> DataFrame:
    return _filter_accepted_payments(transactions).withColumn(
        "slot", _slot_index("created_at")
    )


def _aggregate_slots(payments: DataFrame) -> DataFrame:
    return payments.groupBy(*_SLOT_KEYS).agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        count("*").alias("payments"),
        count_if(failed()).alias("failed"),
        *gold.measures("revenue"),
        max_by(failed(), struct("created_at", "transaction_id")).alias(
            "ends_in_failure"
        ),
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("first_at") - lag("last_at").over(user_window)
    return (
        slots.withColumn("starts_anew", gap > timedelta(seconds=SESSION_GAP))
        .withColumn("session", count_if("starts_anew").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("payments").alias("payments"),
            F.sum("failed").alias("failed"),
            money_sum(col("revenue")).alias("revenue"),
            max_by("ends_in_failure", "slot").alias("abandoned"),
        )
        .drop("session")
    )
