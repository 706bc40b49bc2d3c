"""Test non-SQL analytics: iterative ones against brute force, estimates against error bounds."""

from collections import Counter
from datetime import date
from math import sqrt

import pytest
from pyspark.sql.functions import col, when

from paystrata.analytics import queries, trends
from paystrata.audit.profiles import find_frequent_values
from paystrata.audit.queries import approx_hot_keys
from paystrata.plans.inputs import read_payments
from tests import brute_force
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch(folder, statement):
    return run_sql(folder, statement, "layers").fetchall()


def test_linked_accounts_match_brute_force(spark, folder):
    memberships = []
    accounts_sql = "SELECT user_id, name, email, created_at FROM first_users WHERE user_id IS NOT NULL"
    for user, name, email, signup in fetch(folder, accounts_sql):
        name, email = ((text or "").lower().strip() for text in (name, email))
        memberships.append((user, ("alone", user)))
        if "@" in email:
            memberships.append((user, ("email", email)))
        if name and signup is not None:
            memberships.append((user, ("name", name, signup)))
    roots = brute_force.connected_components(memberships)
    component_sizes = Counter(roots.values())
    expected = [(user, root, component_sizes[root]) for user, root in roots.items()]
    assert_same_rows(queries.linked_accounts(spark, folder), expected)


def test_expected_failures_match_brute_force(spark, folder):
    select_clause = (
        "SELECT payment_method, channel, count(*), count(*) FILTER (NOT paid)"
    )
    cells = fetch(folder, f"{select_clause} FROM facts GROUP BY ALL")
    assert_same_rows(
        queries.friction_expected_failures(spark, folder),
        [
            (*cell, expected, cell[3] / expected if expected else None)
            for cell, expected in zip(cells, brute_force.fitted_margins(cells))
        ],
    )


@pytest.mark.parametrize("dataset", ["large_dir", "awkward_dir"])
def test_active_users_are_estimated_for_every_calendar_day(request, spark, dataset):
    folder = request.getfixturevalue(dataset)
    daily_rows = fetch(
        folder, "SELECT created_at::DATE, list(user_id) FROM payments GROUP BY ALL"
    )
    payers = {day.toordinal(): users for day, users in daily_rows}
    estimates = sorted(queries.approx_active_users(spark, folder).collect())
    assert [row[0].toordinal() for row in estimates] == list(
        range(min(payers), max(payers) + 1)
    )
    for day, payment_count, *window_estimates in estimates:
        assert payment_count == len(payers.get(day.toordinal(), []))
        for window_days, estimate in zip((1, 7, 30), window_estimates):
            window_payers = (
                payers.get(day.toordinal() - lag, []) for lag in range(window_days)
            )
            exact = len(set().union(*window_payers))
            assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_daily_sketches_estimate_active_users_over_a_date_range(spark, medium_dir):
    sketches = trends.build_daily_user_sketches(read_payments(spark, medium_dir))
    estimate = trends.estimate_active_users(
        sketches, date(2024, 2, 3), date(2024, 7, 9)
    ).first()[0]
    exact_sql = """SELECT count(DISTINCT user_id) FROM payments
               WHERE created_at::DATE BETWEEN '2024-02-03' AND '2024-07-09'"""
    assert estimate == pytest.approx(fetch(medium_dir, exact_sql)[0][0], rel=0.05)


def test_monthly_estimates_are_deterministic_and_within_six_standard_errors(
    spark, folder
):
    totals_sql = """SELECT date_trunc('month', created_at)::DATE,
                       [count(*), count(*) FILTER (NOT paid), sum(earned)::DOUBLE],
                       [count(*), count(*) FILTER (NOT paid), sum(earned::DOUBLE ** 2)]
                FROM payments GROUP BY ALL ORDER BY 1"""
    estimates = sorted(queries.sampled_kpi_estimates(spark, folder).collect())
    for row, (month, totals, sums_sq) in zip(
        estimates, fetch(folder, totals_sql), strict=True
    ):
        assert (row.month_start, row.est_payments) == (month, 10 * row.sampled)
        for estimate, total, sum_sq in zip(row[2:], totals, sums_sq):
            assert abs(estimate - total) <= 18 * sqrt(sum_sq)
    assert_same_rows(
        trends.estimate_monthly_totals(read_payments(spark, folder).repartition(5)),
        estimates,
    )


def assert_hot_values_found(reported, counts):
    total = sum(counts.values())
    estimates = {row.hot_value: row.estimated_rows for row in reported}
    assert {row.column_rows for row in reported} <= {total}
    assert {
        value for value, count in counts.items() if count >= max(2, 0.002 * total)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= max(2, 0.001 * total)
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_detects_hot_keys_in_raw_feeds(spark, folder):
    reported = approx_hot_keys(spark, folder).collect()
    for source, table in {
        "users.email": "raw_users",
        "transactions.user_id": "raw_transactions",
        "transaction_details.transaction_id": "raw_details",
    }.items():
        column = source.partition(".")[2]
        counts_sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
        source_hot_keys = [row for row in reported if row.source_column == source]
        assert_hot_values_found(source_hot_keys, dict(fetch(folder, counts_sql)))


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = col("id")
    value = when(id_col % 500 == 0, "hot").when(id_col % 1250 == 1, "lukewarm")
    df = spark.range(500_000, numPartitions=6).select(
        value.otherwise(id_col.cast("string"))
    )
    reported = find_frequent_values({"x": df}).collect()
    assert [row.hot_value for row in reported] == ["hot"]
    assert reported[0].estimated_rows == pytest.approx(1_000, abs=250)
