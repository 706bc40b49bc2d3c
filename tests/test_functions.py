import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from math import inf, nan

import pytest
from pyspark.sql.functions import avg, col, corr, stddev

from paystrata.functions import dates, draws, formats, money, numbers, text


@pytest.fixture
def check(table):
    """Return a helper that checks a column function against an input-to-output mapping."""

    def assert_outputs(function, data_type, expected):
        df = table(f"x {data_type}", [(value,) for value in expected])
        actual = [row[0] for row in df.select(function(col("x"))).collect()]
        assert actual == list(expected.values())

    return assert_outputs


def test_normalize_strips_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.normalize,
        "string",
        {
            "\u00a0\tSUCCESS\r\n\u3000": "success",
            " A b ": "a b",
            "\u200bÑ": "\u200bñ",
            None: None,
        },
    )


def test_casing_matches_python(check):
    words = ["bank_transfer", "DÉBITO x2go", "", "?", "card "]
    check(text.title_case, "string", {word: word.title() for word in words})
    check(text.capitalize, "string", {word: word.capitalize() for word in words})


def test_padded_ids_are_not_truncated(check):
    check(
        lambda x: text.padded_id("U", x, 5),
        "bigint",
        {7: "U00007", 1234567: "U1234567"},
    )


def test_read_number_parses_only_decimal_numbers(check):
    valid = {"431.0": 431.0, "-1e3": -1000.0, "+.5": 0.5, "7.": 7.0}
    invalid = dict.fromkeys(
        ["$48000", "1d", "inf", " 1", "1\n", "0x10", ".", "1,5", "٣"]
    )
    check(text.read_number, "string", valid | invalid)


def test_read_timestamp_parses_only_valid_dates_in_supported_formats(check):
    valid = {
        day: datetime.fromisoformat(day)
        for day in ("2024-02-29", "2024-03-10 02:30:00")
    }
    invalid = [
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T10:00:00",
        "2024-01-01 24:00:00",
        "2024",
    ]
    check(dates.read_timestamp, "string", valid | dict.fromkeys([*invalid, None]))


def test_timestamp_ntz_arithmetic_ignores_daylight_saving(check):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59)
    epoch = datetime(1970, 1, 1)
    seconds = {
        ts: int((ts - epoch).total_seconds())
        for ts in (dst_gap, dst_overlap, pre_epoch)
    }
    check(dates.epoch_seconds, "timestamp_ntz", seconds)
    check(
        dates.from_epoch_seconds,
        "bigint",
        {offset: ts for ts, offset in seconds.items()},
    )
    since_midnight = partial(
        dates.hours_between, dates.timestamp_literal(date(2024, 3, 10))
    )
    check(since_midnight, "timestamp_ntz", {datetime(2024, 3, 10, 4, 30): 4.5})


def test_days_between_counts_calendar_days(check):
    start = dates.timestamp_literal(datetime(2024, 1, 1, 23, 50))
    check(
        lambda x: dates.days_between(start, x),
        "timestamp_ntz",
        {datetime(2024, 1, 2, 0, 10): 1},
    )


def test_is_positive_rejects_zero_nan_and_null(check):
    expected = {0.01: True, inf: True, 0.0: False, nan: False, None: False}
    check(numbers.is_positive, "double", expected)


def test_truncate_and_clamp_preserve_nulls(check):
    truncated = {1999.99: 1000, -1500.0: -1000, inf: inf, None: None}
    check(lambda x: numbers.truncate(x, 1000.0), "double", truncated)
    check(
        lambda x: numbers.clamp(x, 0, 10),
        "double",
        {-1.0: 0, 5.5: 5.5, 11.0: 10, None: None},
    )


def test_formats_round_half_to_even(check):
    check(
        formats.as_money,
        "double",
        {1234.5: "$1,234", 1235.5: "$1,236", 0.0: "$0", None: None},
    )
    check(formats.as_percent, "double", {0.8125: "81.2%", 12.5: "1250.0%", None: None})
    check(formats.as_milliseconds, "double", {1204.5: "1204 ms"})
    check(formats.as_truncated, "double", {1204.9: "1,204", -0.5: "0"})
    check(formats.as_ratio, "double", {3.14: "3.1×"})


def test_money_sums_are_exact_under_any_partitioning(table):
    rng = random.Random(1)
    amounts = [Decimal(rng.randrange(10**11)) / 100 for _ in range(2_000)]
    df = table("amount double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        total = (
            df.repartition(num_partitions)
            .agg(money.money_sum(col("amount")))
            .first()[0]
        )
        assert total == float(sum(amounts))


def test_cents_preserves_fractions_and_large_amounts(check):
    check(
        money.cents,
        "double",
        {0.29: 29.0, 0.00125: 0.125, 2.0**200: 100 * 2.0**200, inf: inf},
    )


def test_seeded_md5_matches_hashlib(check):
    expected = hashlib.md5(b"42:audit:9000000000").hexdigest()
    check(
        lambda x: draws.seeded_md5(42, "audit", x), "bigint", {9_000_000_000: expected}
    )


def test_random_draws_match_their_distributions_and_are_uncorrelated(spark):
    key = col("id")
    uniform_a = draws.random_uniform(1, "a", key)
    uniform_b = draws.random_uniform(1, "b", key)
    normal = draws.normal(1, "a", key)
    weighted = draws.weighted_choice(1, "c", key, {0: 9, 1: 1})
    stats = spark.range(100_000).agg(
        avg(uniform_a),
        corr(uniform_a, uniform_b),
        avg(normal),
        stddev(normal),
        avg(weighted),
    )
    assert tuple(stats.first()) == pytest.approx((0.5, 0, 0, 1, 0.1), abs=0.012)
