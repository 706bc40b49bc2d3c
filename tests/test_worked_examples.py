"""Check query results against hand-calculated expected values. All test data is synthetic."""

from datetime import date, datetime, time

import pytest

from paystrata.audit.flows import check_load_volumes
from paystrata.definitions import discover_queries
from paystrata.models.forecast import forecast
from paystrata.sources.feeds import Layer
from tests.comparing import assert_same_rows
from tests.datasets import write_raw

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
NEW_YEAR = datetime(2024, 1, 1)
RENAMED = datetime(2024, 2, 1)
WINTER = datetime(2024, 1, 10, 12)
SPRING = datetime(2024, 3, 10, 12)
A_YEAR_LATE = datetime(2025, 1, 10, 12)
LAST_LOAD = datetime(2025, 3, 10, 12)

USERS = [
    (1, "U1", "Ana", None, None, NEW_YEAR),
    (2, "U2", "Luz", None, None, NEW_YEAR),
    (3, "U1", "Ana\nRuiz", None, None, RENAMED),
]
TRANSACTIONS = [
    (1, "T1", "U1", 100.0, "success", "2024-01-10 10:00:00", WINTER),
    (2, "T2", "U2", 200.0, "SUCCESS", "2024-01-10 11:00:00", WINTER),
    (3, "T3", "U2", 10.0, "failed", "2024-01-10 08:00:00", WINTER),
    (4, "T4", "U2", 20.0, "failed", "2024-01-10 09:00:00", WINTER),
    (5, "T5", "U2", 1000.0, "success", "2024-01-10 12:00:00", A_YEAR_LATE),
    (6, "T6", "U1", 150.0, "success", "2024-02-10 12:00:00", SPRING),
    (7, "T7", "U2", 50.0, "success", "2024-03-10 10:00:00", SPRING),
    (8, "T8", "U1", -5.0, "success", "soon", SPRING),
    (9, "T8", "U1", 5.0, "success", "soon", SPRING),
    (10, "T9", "U9", 5.0, "pending", None, SPRING),
]
DETAILS = [
    *((n, f"D{n}", f"T{n}", "card", "WEB", 100.0 * n, WINTER) for n in range(1, 6)),
    (6, "D6", "T6", "pse", "api", 50.0, SPRING),
    (7, "D7", "T7", "pse", "api", 150.0, SPRING),
    (8, "D8", "T7", "pse", "api", None, LAST_LOAD),
    (9, "D9", "T8", "pse", "api", None, SPRING),
    (10, "D0", "T0", "pse", "api", None, SPRING),
]

SHARED_POINTS = [
    ("monthly_transactions", "2024-01", None, 5),
    ("monthly_transactions", "2024-02", None, 1),
    ("monthly_transactions", "2024-03", None, 1),
    ("monthly_success_rate", "2024-01", None, 0.6),
    ("monthly_success_rate", "2024-02", None, 1),
    ("monthly_success_rate", "2024-03", None, 2),
    ("channel_latency_ms", "web", None, 300),
    ("channel_latency_ms", "api", None, 100),
    ("friction", "card", "web", 0.6),
    ("friction", "pse", "api", 1.5),
    ("top_user_revenue", "U2", "Luz", 1300),
    ("top_user_revenue", "U1", "Ana", 250),
]
CARD_RESTATED = ("restated", 4, 5, 330, 1330)
PSE_RESTATED = ("restated", 2, 2, 200, 250)

EXPECTED = {
    "revenue_bridge": [
        (JAN, 0, 1300, 0, 0, 0, 0, 1300),
        (FEB, 1300, 0, 0, 50, 0, 1200, 150),
        (MAR, 150, 0, 50, 0, 0, 150, 50),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 2, 1, 1300),
        (JAN, 1, 2, 1, 0.5, 150),
        (JAN, 2, 2, 1, 0.5, 50),
    ],
    "monthly_top_users": [
        (JAN, "U2", 1, 1200, 12 / 13, None),
        (JAN, "U1", 2, 100, 1 / 13, None),
        (FEB, "U1", 1, 150, 1, 2),
        (MAR, "U2", 1, 100, 1, None),
    ],
    "method_outage_episodes": [("card", WINTER.date(), WINTER.date(), 1, 5, 2, 30)],
    "rejected_rows": [
        ("users", 3, "U1", "duplicate"),
        ("transactions", 8, "T8", "bad_amount"),
        ("transactions", 9, "T8", "duplicate"),
        ("transactions", 10, "T9", "bad_status"),
        ("transaction_details", 9, "D9", "rejected_transaction"),
        ("transaction_details", 10, "D0", "unknown_transaction"),
    ],
    "conflicting_duplicates": [("T8", 2, 2, 8, "amount", True)],
    "late_arrival_profile": [
        (WINTER.date(), 4, 0, 0, 0, 2.5, 4),
        (SPRING.date(), 4, 2, 1, 1, (2 + 29 * 24) / 2, 29 * 24),
        (A_YEAR_LATE.date(), 1, 0, 1, 1, 366 * 24, 366 * 24),
    ],
    "stream_quality_monitor": [
        (WINTER.date(), 4, 0, 0, 0, 0, 0),
        (SPRING.date(), 5, 1, 1, 1, 2, 0.4),
        (A_YEAR_LATE.date(), 1, 0, 0, 0, 0, 0),
    ],
    "stream_enriched_facts": [
        (
            "D1",
            "T1",
            "U1",
            "Ana",
            100,
            "success",
            WINTER.replace(hour=10),
            "card",
            "web",
            100,
        ),
        (
            "D2",
            "T2",
            "U2",
            "Luz",
            200,
            "success",
            WINTER.replace(hour=11),
            "card",
            "web",
            200,
        ),
        (
            "D3",
            "T3",
            "U2",
            "Luz",
            10,
            "failed",
            WINTER.replace(hour=8),
            "card",
            "web",
            300,
        ),
        (
            "D4",
            "T4",
            "U2",
            "Luz",
            20,
            "failed",
            WINTER.replace(hour=9),
            "card",
            "web",
            400,
        ),
        ("D5", "T5", "U2", "Luz", 1000, "success", WINTER, "card", "web", 500),
        (
            "D6",
            "T6",
            "U1",
            "Ana",
            150,
            "success",
            WINTER.replace(month=2),
            "pse",
            "api",
            50,
        ),
        (
            "D7",
            "T7",
            "U2",
            "Luz",
            50,
            "success",
            SPRING.replace(hour=10),
            "pse",
            "api",
            150,
        ),
        (
            "D8",
            "T7",
            "U2",
            "Luz",
            50,
            "success",
            SPRING.replace(hour=10),
            "pse",
            "api",
            None,
        ),
    ],
    "gold_user_upsert": [
        ("U1", 2, 250, 250, 1, WINTER.replace(hour=10), WINTER.replace(month=2), 1),
        ("U2", 5, 1330, 1300, 0.8, WINTER.replace(hour=8), SPRING.replace(hour=10), 3),
    ],
    "kpi_scorecard": [
        ("total_transactions", "7"),
        ("total_users", "2"),
        ("total_amount", "$1,580"),
        ("success_rate", "85.7%"),
        ("avg_amount", "$198"),
        ("total_amount_success", "$1,550"),
        ("avg_processing_time_ms", "243 ms"),
        ("period", "2024-01-10 → 2024-03-10"),
    ],
    "report_tables": [
        ("method", 1, "card", "5", "$1,330", "$266", "60.0%", "300"),
        ("method", 2, "pse", "2", "$250", "$83", "150.0%", "100"),
        ("channel", 1, "web", "5", "$1,330", None, "60.0%", "300"),
        ("channel", 2, "api", "2", "$250", None, "150.0%", "100"),
        ("top_users", 1, "Luz", "5", "$1,300", "$222", "80.0%", None),
        ("top_users", 2, "Ana", "2", "$250", "$125", "100.0%", None),
    ],
    "report_series": [
        *SHARED_POINTS,
        ("method_amount", "card", None, 1330),
        ("method_amount", "pse", None, 250),
    ],
    "dashboard_series": [
        *SHARED_POINTS,
        ("method_transactions", "card", None, 5),
        ("method_transactions", "pse", None, 2),
        ("method_success_pct", "card", None, 60),
        ("method_success_pct", "pse", None, 150),
        ("channel_success_rate", "web", None, 0.6),
        ("channel_success_rate", "api", None, 1.5),
    ],
    "report_findings": [
        ("friction", "failure_rate", "card + web", 0.4, "40.0%"),
        ("friction", "total_transactions", "card + web", 5, "5"),
        ("friction", "global_failure_rate", "card + web", 1 / 7, "14.3%"),
        ("latency_gap", "slowest_ms", "web vs api", 300, "300 ms"),
        ("latency_gap", "fastest_ms", "web vs api", 100, "100 ms"),
        ("latency_gap", "ratio", "web vs api", 3, "3.0×"),
        ("method_concentration", "total_amount", "Card", 1330, "$1,330"),
        ("method_concentration", "share_pct", "Card", 1330 / 15.8, "84%"),
        ("method_concentration", "success_rate", "Card", 0.6, "60.0%"),
        ("user_concentration", "top_users_share", "top 50", 1, "100%"),
    ],
    "user_profile_history": [
        ("U1", 1, "Ana", None, NEW_YEAR, RENAMED, 1, 100),
        ("U1", 2, "Ana\nRuiz", None, RENAMED, None, 1, 150),
        ("U2", 1, "Luz", None, NEW_YEAR, None, 5, 1250),
    ],
    "delivery_row_audit": [
        ("users", 3, 1, 20, 2, 1, 2),
        ("transactions", 10, 0, 10 * 4 + 8 * 7 + 2 * 6 + 7 * 19 + 2 * 4, 7, 3, 7),
        ("transaction_details", 10, 0, 5 * 11 + 5 * 10, 8, 2, 8),
    ],
    "gold_restatement": [
        ("gold_kpi_overall", None, None, "restated", 6, 7, 530, 1580),
        ("gold_kpi_by_user", "U2", None, "restated", 4, 5, 280, 1330),
        ("gold_kpi_by_payment_method", "card", None, *CARD_RESTATED),
        ("gold_kpi_by_payment_method", "pse", None, *PSE_RESTATED),
        ("gold_kpi_by_channel", "web", None, *CARD_RESTATED),
        ("gold_kpi_by_channel", "api", None, *PSE_RESTATED),
        ("gold_kpi_by_method_channel", "card", "web", *CARD_RESTATED),
        ("gold_kpi_by_method_channel", "pse", "api", *PSE_RESTATED),
        ("gold_kpi_by_day", "2024-01-10", None, *CARD_RESTATED),
        ("gold_kpi_by_day", "2024-03-10", None, "restated", 1, 1, 50, 100),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("worked"), USERS, TRANSACTIONS, DETAILS)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    assert_same_rows(discover_queries()[name](spark, folder), EXPECTED[name])


def test_load_volume_check_flags_missing_high_and_low_loads(table):
    mondays = [date.fromisocalendar(2024, week, 1) for week in range(1, 10)]

    def make_feed_df(*row_counts):
        loads = [
            [(datetime.combine(day, time()),)] * n
            for day, n in zip(mondays, row_counts)
        ]
        return table("ingested_at timestamp_ntz", sum(loads, []))

    raw = Layer(
        make_feed_df(),
        make_feed_df(100, 104, 96, 200, 100, 30, 100, 100),
        make_feed_df(100, 100),
    )
    verdicts = {
        row[:2]: row.verdict
        for row in check_load_volumes(raw, as_of=mondays[-1]).collect()
    }

    def format_monday_verdicts(feed_name):
        return " ".join(verdicts[feed_name, day] for day in mondays)

    expected_transaction_verdicts = (
        "unknown normal normal high normal low normal normal missing"
    )
    assert format_monday_verdicts("transactions") == expected_transaction_verdicts
    assert (
        format_monday_verdicts("transaction_details")
        == "unknown normal" + " missing" * 7
    )
    assert format_monday_verdicts("users") == " ".join(["missing"] * 9)


def test_forecast_drops_to_zero_after_prolonged_inactivity(table):
    january_rows = [("card", date(2024, 1, day), 100) for day in range(1, 32)]
    history_df = table(
        "payment_method string, transaction_date date, actual bigint", january_rows
    )
    for start_date, expected in ((FEB, 100), (date(2024, 4, 1), 0)):
        assert_same_rows(
            forecast(history_df, start_date, start_date),
            [("card", start_date, expected)],
        )
