"""Test late data, superseded rows and crash recovery in streaming jobs. All test data is synthetic."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from paystrata.sources.feeds import DETAILS, TRANSACTIONS
from paystrata.streaming.layers import SilverStream
from paystrata.streaming.monitors import UnmatchedMonitor
from paystrata.streaming.summaries import (
    DailyTotalsStream,
    FailureAlertStream,
    SessionStream,
)
from tests.comparing import assert_same_rows, rows_of
from tests.datasets import LOADED_AT, write_rows


def payment(row_no, transaction_id, time, status="success"):
    return (
        row_no,
        transaction_id,
        "U1",
        10.0,
        status,
        f"2024-03-10 {time}:00",
        LOADED_AT,
    )


@pytest.fixture
def users(raw_layer):
    return raw_layer([("U1", "Ana", None, None)]).users


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes raw rows to a new file in the stream's input directory."""
    file_ids = count()

    def write_input_file(*rows, feed=TRANSACTIONS):
        path = tmp_path / "inbox" / feed.name / f"{next(file_ids)}.parquet"
        write_rows(path, feed.raw_columns, rows)

    return write_input_file


def test_batch_is_counted_exactly_once_after_crash_between_table_writes(
    spark, users, inbox, arrive, tmp_path
):
    def simulate_crash(batch_id):
        raise OSError("The machine is gone")

    arrive(payment(1, "T1", "10:00"), payment(2, "T2", "11:00", "failed"))
    failing_job = DailyTotalsStream(spark, f"{tmp_path}/job", users)
    failing_job.days.update = simulate_crash
    with pytest.raises(StreamingQueryException, match="The machine is gone"):
        failing_job.start(inbox).awaitTermination()

    arrive(payment(3, "T1", "10:00"), payment(4, "T3", "12:00"))
    restarted_job = DailyTotalsStream(spark, f"{tmp_path}/job", users)
    restarted_job.start(inbox).awaitTermination()
    assert rows_of(restarted_job.result().drop("transaction_date")) == [
        (3, 1, 30, 20, 2 / 3)
    ]


def test_stream_processes_backlog_in_bounded_micro_batches(
    spark, users, inbox, arrive, tmp_path
):
    job = SilverStream(spark, f"{tmp_path}/job", users)
    arrive(payment(1, "T1", "10:00"))
    arrive(payment(2, "T2", "11:00"))
    query = job.start(inbox, {"processingTime": "1 second"}, maxBytesPerTrigger="1")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.transactions.has(1)
    assert_same_rows(job.result().select("transaction_id"), [("T1",), ("T2",)])


def test_invalid_timestamp_raises_until_row_is_superseded(
    spark, users, inbox, arrive, tmp_path
):
    job = SilverStream(spark, f"{tmp_path}/job", users)
    arrive(payment(5, "T1", "25:61"))
    job.start(inbox).awaitTermination()
    with pytest.raises(ValueError, match="is not a date"):
        job.result()

    arrive(payment(4, "T1", "10:00", "pending"))
    job.start(inbox).awaitTermination()
    assert job.result().isEmpty()


def test_late_rows_merge_and_split_sessions(spark, users, inbox, arrive, tmp_path):
    job = SessionStream(spark, f"{tmp_path}/job", users)

    def update_sessions(*rows):
        arrive(*rows)
        job.start(inbox).awaitTermination()
        return rows_of(
            job.result().orderBy("session_start").select("payments", "abandoned")
        )

    split_sessions = [(1, False), (1, True)]
    assert (
        update_sessions(
            payment(10, "T1", "01:45"), payment(11, "T2", "02:45", "failed")
        )
        == split_sessions
    )
    assert update_sessions(payment(12, "T3", "02:15")) == [(3, True)]
    assert update_sessions(payment(9, "T3", "02:15", "pending")) == split_sessions


@pytest.mark.usefixtures("all_tables_large")
def test_failure_alert_is_raised_and_retracted(
    spark, users, raw_layer, inbox, arrive, tmp_path
):
    details_df = raw_layer(
        details=[(f"D{n}", f"T{n}", "Card", "web", 1.0) for n in range(7)]
    ).details
    job = FailureAlertStream(spark, f"{tmp_path}/job", users, details_df)
    arrive(
        *(
            payment(n, f"T{n}", "07:59", "failed" if n < 2 else "success")
            for n in range(5)
        )
    )
    job.start(inbox).awaitTermination()
    window_starts = [datetime(2024, 3, 10, hour) for hour in range(2, 8)]
    assert_same_rows(job.notices(0), [(start, "card", True) for start in window_starts])

    arrive(payment(5, "T5", "03:00"), payment(6, "T6", "03:00"))
    job.start(inbox).awaitTermination()
    assert_same_rows(
        job.notices(1), [(start, "card", False) for start in window_starts[:2]]
    )
    assert_same_rows(
        job.result().select("window_start"), [(start,) for start in window_starts[2:]]
    )


@pytest.mark.usefixtures("all_tables_large")
def test_details_match_within_one_day_regardless_of_arrival_order(
    spark, inbox, arrive, tmp_path
):
    job = UnmatchedMonitor(spark, f"{tmp_path}/job")
    detail_times = {
        "a day before": datetime(2024, 3, 9, 12),
        "a day after": datetime(2024, 3, 11, 12),
        "too early": datetime(2024, 3, 9, 11, 59, 59, 999_999),
        "too late": datetime(2024, 3, 11, 12, 0, 0, 1),
    }
    row_numbers = count()
    noon = datetime(2024, 3, 10, 12)
    for txn_prefix, detail_prefix in (("A", "B"), ("B", "A")):
        arrive(
            *(
                (next(row_numbers), txn_prefix + name, *[None] * 4, noon)
                for name in detail_times
            )
        )
        rows = [
            (
                next(row_numbers),
                None,
                detail_prefix + name,
                *[None] * 3,
                detail_times[name],
            )
            for name in detail_times
        ]
        arrive(*rows, feed=DETAILS)
        job.start(inbox).awaitTermination()
    unmatched_ids = {row.transaction_id for row in job.result().collect()}
    assert unmatched_ids == {
        prefix + name for prefix in "AB" for name in ("too early", "too late")
    }
