"""Test retries, double charges and bursts at their time limits and across time bucket boundaries."""

import random
from datetime import datetime, timedelta

import pytest

from paystrata.analytics import queries, sequences
from paystrata.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import to_raw_rows, write_raw

# Midnight is a boundary for every time bucket size.
MIDNIGHT = datetime(2024, 3, 10)


@pytest.fixture
def attempts(table):
    """Return a factory for same-user, same-amount payments from (ID, seconds after midnight, status)."""

    def build_payments(*rows):
        return table(
            "transaction_id string, user_id string, amount double, status string,"
            " created_at timestamp_ntz",
            [
                (txn_id, "U1", 9.5, status, MIDNIGHT + timedelta(seconds=offset))
                for txn_id, offset, status in rows
            ],
        )

    return build_payments


def test_successful_retry_matches_all_failures_in_previous_30_minutes(attempts):
    payments_df = attempts(
        ("A", -1_741, "failed"),
        ("B", -1_740, "failed"),
        ("C", 60, "failed"),
        ("D", 60, "success"),
        ("E", 60, "failed"),
    )
    assert_same_rows(
        sequences.match_successful_retries(payments_df).drop(
            "user_id", "amount", "failed_at"
        ),
        [
            ("A", None, None, None),
            ("B", "D", 1_800, 1),
            ("C", "D", 0, 0),
            ("E", None, None, None),
        ],
    )


def test_three_rapid_charges_flag_two_double_charges(attempts):
    payments_df = attempts(
        ("A", -300, "success"),
        ("B", -100, "failed"),
        ("C", 0, "success"),
        ("D", 0, "success"),
        ("E", 301, "success"),
    )
    suspects_df = sequences.detect_double_charges(payments_df).drop(
        "user_id", "amount", "charged_at"
    )
    assert_same_rows(suspects_df, [("C", "A", 300), ("D", "C", 0)])


@pytest.mark.parametrize(
    "query",
    [
        queries.failed_payment_recovery,
        queries.retry_method_fallback,
        queries.double_charge_suspects,
        queries.payment_velocity_alerts,
    ],
)
def test_time_bucketing_preserves_results_for_high_volume_user(spark, tmp_path, query):
    rng, indices = random.Random(9), range(1_500)

    def make_payment(index):
        created_at = MIDNIGHT + timedelta(minutes=rng.randrange(3 * 24 * 60))
        status = rng.choice(["success", "failed", "failed"])
        return f"T{index}", "U1", rng.choice([5.0, 6.0]), status, str(created_at)

    details = (
        (f"D{n}", f"T{n}", rng.choice(["card", None]), "web", 1.0) for n in indices
    )
    users = to_raw_rows(("U1", None, None, None))
    raw_dir = write_raw(
        tmp_path, users, to_raw_rows(*map(make_payment, indices)), to_raw_rows(*details)
    )
    assert_matches_sql(query(spark, raw_dir), raw_dir, load_sql_definition(query))
