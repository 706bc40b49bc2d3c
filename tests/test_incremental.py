"""Test change logs and the incremental tables built on them. All records are synthetic."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, dayofmonth, lit, pmod, xxhash64

from paystrata.operators.live import IncrementalCounts
from paystrata.operators.lookups import MAX_IN_LIST_VALUES, among
from paystrata.plans import gold, silver
from paystrata.plans.incremental import DailyKpis
from paystrata.plans.merge import merge_delivery, prepare_merges
from paystrata.sources import files
from paystrata.sources.changelog import ChangeLog, as_inserts, as_deletes
from paystrata.sources.feeds import Layer, read_raw
from paystrata.streaming.summaries import SessionStream
from tests.comparing import assert_same_rows, rows_of
from tests.plans import records_read


@pytest.fixture
def entries(table):
    return lambda *rows: table("key string, value bigint", rows)


def test_change_log_commits_are_idempotent_and_ordered(entries, tmp_path):
    log = ChangeLog(str(tmp_path), entries(), ["key"])
    log.commit(1, as_inserts(entries(("a", 1), (None, 2)), 1))
    stale_df = log.current().filter("key IS NULL")
    log.commit(4, as_inserts(entries((None, 3)), 4).unionByName(as_deletes(stale_df)))
    log.commit(4, as_inserts(entries(("replayed", 9)), 4))

    assert_same_rows(log.current(), [("a", 1, 1), (None, 3, 4)])
    assert_same_rows(log.kept(4), [("a", 1, 1)])
    assert_same_rows(log.changes(4), [(None, 3, 4, 1), (None, 2, 1, -1)])
    with pytest.raises(ValueError, match="older"):
        log.commit(2, as_inserts(entries(), 2))


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(entries, tmp_path):
    log = ChangeLog(str(tmp_path), entries(), ["key"])
    partial_batch = as_inserts(entries(("half written", 1)), 0).drop("_sign")
    partial_batch.write.parquet(f"{tmp_path}/batch=0/_sign=1")
    assert log.current().isEmpty()
    log.commit(0, as_inserts(entries(("whole", 1)), 0))
    assert rows_of(log.current()) == [("whole", 1, 0)]


def test_file_listing_is_cached_until_another_writer_commits(entries, tmp_path):
    log, other_writer = (ChangeLog(str(tmp_path), entries(), ["key"]) for _ in range(2))
    log.commit(0, as_inserts(entries(("a", 1)), 0))
    with patch.object(files, "matching", side_effect=AssertionError("listed again")):
        log.commit(1, as_inserts(entries(("b", 2)), 1))
        assert log.current().count() == 2
    other_writer.commit(7, as_inserts(entries(("c", 3)), 7))
    assert_same_rows(log.current(), [("a", 1, 0), ("b", 2, 1), ("c", 3, 7)])
    with pytest.raises(ValueError, match="older"):
        log.commit(2, as_inserts(entries(), 2))


@pytest.mark.parametrize(
    "key",
    [
        "format_string('T%010d', id)",
        "id + 1000000",
        "date_add(DATE'1900-01-01', int(id))",
    ],
)
def test_large_batch_lookup_stays_selective_with_late_arriving_keys(spark, key):
    history = spark.range(50_000).selectExpr("id", f"if(id = 0, NULL, {key}) AS key")
    in_batch = col("id").isin(0, 5, 20_000) | (
        col("id") >= 50_000 - 2 * MAX_IN_LIST_VALUES
    )
    batch = history.filter(in_batch)
    candidates = history.filter(among(batch, "key"))
    assert candidates.filter(in_batch).count() == batch.count()
    assert candidates.count() < 1.1 * batch.count()


@pytest.mark.parametrize("plans", ["distributed", "all_tables_large"])
def test_counts_update_only_affected_keys_and_use_snapshots(
    request, entries, tmp_path, plans
):
    request.getfixturevalue(plans)
    counts = IncrementalCounts(str(tmp_path), entries(), ["key"])
    counts.batches_per_snapshot = 2
    counts.update(0, entries(("kept", 1), ("vanishes", 2), (None, 3)))
    counts.update(1, entries((None, 4)))
    counts.update(2, entries(("vanishes", -2), ("new", 5), (None, 1)))
    assert_same_rows(counts.current(), [("kept", 1, 0), (None, 8, 2), ("new", 5, 2)])
    assert all(
        "snapshot=1" in file or "batch=2" in file
        for file in counts.current().inputFiles()
    )


@pytest.mark.usefixtures("all_tables_large")
def test_daily_kpis_match_full_rebuild_after_each_load(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(ChangeLog, "batches_per_snapshot", 2)
    raw = read_raw(spark, awkward_dir)
    load_id_col = pmod(xxhash64("row_no"), lit(3))
    for load_id in range(3):
        kpis = DailyKpis(spark, str(tmp_path))
        for _ in range(2):
            kpis.apply(
                load_id, Layer(*(df.filter(load_id_col == load_id) for df in raw))
            )
        loaded_raw = Layer(*(df.filter(load_id_col <= load_id) for df in raw))
        assert_same_rows(
            kpis.result().drop("last_load"),
            gold.kpi_by_day(gold.build_facts_from_raw(loaded_raw)),
        )


def test_load_rewrites_only_affected_days_and_deletes_empty_days(
    spark, raw_layer, tmp_path
):
    def make_payment(number, day):
        return f"T{number}", "U1", 10.0, "success", f"2024-01-0{day}"

    kpis = DailyKpis(spark, str(tmp_path))
    details = [(f"D{number}", f"T{number}", "card", "web", 1.0) for number in (1, 2)]
    kpis.apply(
        1,
        raw_layer(
            [("U1", None, None, None)],
            [make_payment(1, 1), make_payment(2, 2)],
            details,
            100,
        ),
    )
    kpis.apply(2, raw_layer(transactions=[make_payment(2, 3)], first_row_no=1))

    result = kpis.result().select(dayofmonth("transaction_date"), "last_load")
    assert_same_rows(result, [(1, 1), (3, 2)])
    changes = spark.read.parquet(str(Path(tmp_path, "days", "batch=2")))
    assert_same_rows(
        changes.select(dayofmonth("transaction_date"), "_sign"), [(2, -1), (3, 1)]
    )


@pytest.fixture
def one_payment(raw_layer):
    """Return a batch with a payment and detail for the most active user, plus a new, inactive user."""
    return raw_layer(
        [("U-new", "Ana", None, None)],
        [("T-new", "U000000001", 10.0, "success", "2024-06-03 12:00:00")],
        [("D-new", "T-new", "card", "web", 1.0)],
        first_row_no=2**60,
    )


def test_small_load_avoids_full_state_scan(spark, medium_dir, one_payment, tmp_path):
    raw = read_raw(spark, medium_dir)
    kpis = DailyKpis(spark, str(tmp_path))
    kpis.apply(1, raw)
    history_count = sum(df.count() for df in raw)
    reads_before = records_read(spark)
    kpis.apply(2, one_payment)
    assert (reads_after := records_read(spark)) - reads_before < history_count / 10
    kpis.result().collect()
    assert records_read(spark) - reads_after < 1_000


def test_one_payment_changes_at_most_three_sessions(
    spark, medium_dir, one_payment, tmp_path
):
    raw = read_raw(spark, medium_dir)
    job = SessionStream(spark, str(tmp_path), raw.users)
    job.update(0, raw.transactions)
    job.update(1, one_payment.transactions)
    assert 1 <= job.sessions.changes(1).count() <= 3


def test_small_merge_avoids_full_history_scan(spark, medium_dir, one_payment, tmp_path):
    raw = read_raw(spark, medium_dir)
    row_counts = [df.count() for df in silver.build_silver(raw, str(tmp_path))]
    prepare_merges(raw, str(tmp_path))
    reads_before = records_read(spark)
    merged = merge_delivery(one_payment, str(tmp_path))
    assert records_read(spark) - reads_before < sum(row_counts) / 10
    assert [df.count() - 1 for df in merged] == row_counts
