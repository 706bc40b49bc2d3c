"""Test silver layer cleaning and merging. The users and malformed dates are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, desc, floor, monotonically_increasing_id

from paystrata.functions.dates import timestamp_literal
from paystrata.plans import gold, quality, silver
from paystrata.plans.merge import merge_delivery, prepare_merges
from paystrata.sources.feeds import Layer, read_raw
from tests.comparing import assert_same_rows, rows_of

ANA = ("U1", "Ana", None, "2023-01-05")
NOON = "2024-01-01 12:00:00"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_date_in_retained_row_raises(raw_layer, settings, ansi):
    users = [ANA, ("U2", "Luz", None, "soon")]
    raw = raw_layer(users, [("T1", "U1", 5.0, "success", "2024-02-30")])
    with settings({"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="'soon' in a record of U2 is not a date"):
            silver.clean_users(raw.users).collect()
        with pytest.raises(
            Exception, match="'2024-02-30' in a record of U1 is not a date"
        ):
            silver.clean_transactions(raw.transactions, raw.users).collect()


def test_invalid_date_in_dropped_row_is_ignored_even_with_time_filter(raw_layer):
    raw = raw_layer(
        [ANA, ("U1", "Copy", None, "no date")],
        [
            ("T1", "U1", 5.0, "success", NOON),
            ("T1", "U1", 5.0, "success", "no date"),
            ("T2", "U1", -5.0, "success", "no date"),
            ("T3", "U1", 5.0, "pending", "no date"),
            ("T4", "nobody", 5.0, "success", "no date"),
        ],
        [("D1", "T1", "card", "web", 1.0), ("D4", "T4", "card", "web", 1.0)],
    )
    is_recent = col("created_at") > timestamp_literal(date(2020, 1, 1))
    assert len(silver.clean_users(raw.users).filter(is_recent).collect()) == 1
    assert len(silver.build_payments(raw).filter(is_recent).collect()) == 1
    assert (
        len(
            gold.build_facts_from_raw(raw)
            .filter("transaction_date > '2020-01-01'")
            .collect()
        )
        == 1
    )


def test_null_ids_match_in_silver_but_not_in_gold(raw_layer, tmp_path):
    raw = raw_layer(
        [(None, "Nobody", None, None), ANA],
        [("T1", None, 5.0, "success", NOON), (None, "U1", 6.0, "failed", NOON)],
        [("D1", "T1", "card", "web", 1.0), ("D2", None, "card", "web", 1.0)],
    )
    silver_layer = silver.build_silver(raw, str(tmp_path))
    assert [df.count() for df in silver_layer] == [2, 2, 2]
    quality.enforce(quality.check_layer(silver_layer))
    assert gold.enrich(silver_layer).isEmpty()


def test_cleaning_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    def to_raw_schema(df):
        string_casts = {
            name: col(name).cast("string")
            for name in df.columns
            if name == "created_at"
        }
        return df.withColumns({**string_casts, "row_no": monotonically_increasing_id()})

    raw = read_raw(spark, awkward_dir)
    reordered = Layer(
        *(df.repartition(5).sortWithinPartitions(desc("row_no")) for df in raw)
    )
    first_pass = silver.build_silver(reordered, f"{tmp_path}/once")
    assert_same_rows(gold.enrich(first_pass), gold.build_facts_from_raw(raw))
    second_pass = silver.build_silver(
        Layer(*map(to_raw_schema, first_pass)), f"{tmp_path}/twice"
    )
    for actual_df, expected_df in zip(second_pass, first_pass):
        assert_same_rows(actual_df, expected_df)


def test_quality_enforce_logs_all_check_results_before_raising(raw_layer, caplog):
    invalid_layer = raw_layer(
        [ANA],
        [("T1", "U1", None, "success", NOON), ("T2", "U1", float("nan"), None, NOON)],
        [("D1", "T9", "card", "web", 1.0)],
    )
    with caplog.at_level("INFO", "paystrata"), pytest.raises(quality.QualityError):
        quality.enforce(quality.check_layer(invalid_layer))
    assert caplog.messages == [
        "amount_positive FAILED: 2 violations in 2 rows",
        "status_allowed FAILED: 1 violations in 2 rows",
        "transaction_has_user passed: 0 violations in 2 rows",
        "detail_has_transaction FAILED: 1 violations in 1 rows",
    ]


def test_merge_inserts_resolved_orphans_but_never_replaces_rejected_id(
    raw_layer, tmp_path
):
    initial_batch = raw_layer(
        [ANA],
        [
            ("waits", "U2", 5.0, "success", NOON),
            ("rejected", "U1", -5.0, "success", NOON),
        ],
        [("D1", "waits", "CARD", "web", 1.0), ("D2", "rejected", "card", "web", 1.0)],
        first_row_no=100,
    )
    new_batch = raw_layer(
        [("U2", "Luz", None, None), ("U1", "Renamed", None, None)],
        [
            ("rejected", "U1", 5.0, "success", NOON),
            ("waits", "U1", 9.0, "failed", NOON),
        ],
    )
    silver.build_silver(initial_batch, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="prepare_merges"):
        merge_delivery(new_batch, str(tmp_path))
    prepare_merges(initial_batch, str(tmp_path))
    merged = merge_delivery(new_batch, str(tmp_path))
    assert_same_rows(merged.users.select("name"), [("Ana",), ("Luz",)])
    assert rows_of(merged.transactions.select("transaction_id", "amount")) == [
        ("waits", 5.0)
    ]
    assert rows_of(merged.details.select("detail_id", "payment_method")) == [
        ("D1", "card")
    ]


def test_incremental_merge_with_replayed_batch_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    raw = read_raw(spark, awkward_dir)
    batch_index = floor(col("row_no") * 3 / 2**40)
    first_batch, second_batch, last_batch = (
        Layer(*(df.filter(batch_index == n) for df in raw)) for n in range(3)
    )
    silver.build_silver(first_batch, f"{tmp_path}/merged")
    prepare_merges(first_batch, f"{tmp_path}/merged")
    merge_delivery(second_batch, f"{tmp_path}/merged")
    for _ in range(2):
        merged = merge_delivery(last_batch, f"{tmp_path}/merged")
    for merged_df, rebuilt_df in zip(
        merged, silver.build_silver(raw, f"{tmp_path}/rebuilt")
    ):
        assert_same_rows(merged_df, rebuilt_df)
