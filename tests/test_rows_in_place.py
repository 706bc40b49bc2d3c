"""Test that rows needing no join or deduplication are not shuffled. All test data is synthetic."""

import pytest
from pyspark.sql.functions import col, expr

from paystrata.models.anomalies import score_anomalies
from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import flag_orphans
from paystrata.operators.live import IncrementalDeduplicator
from paystrata.operators.lookups import among, find_candidate_rows
from paystrata.plans import gold, gold_checks, merge, quality, silver
from paystrata.plans.incremental import DailyKpis, UserKpis
from paystrata.sources.changelog import as_inserts, diff_rows
from paystrata.sources.feeds import DETAILS
from paystrata.sources.parquet import materialize, write_bucketed
from paystrata.streaming.monitors import UnmatchedMonitor
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES
from tests.comparing import assert_same_rows, rows_of
from tests.plans import executed_plans, shuffled

ROW_COUNT = 20_000


@pytest.fixture(autouse=True)
def only_tiny_tables_are_small(settings):
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", LARGE_TABLE_BYTES: "4000"}
    ):
        yield


@pytest.fixture(scope="module")
def details(spark):
    """Build details where one row in 50 duplicates the previous ID and a few IDs are null."""
    df = spark.range(0, ROW_COUNT, 1, 2).selectExpr(
        "id AS row_no",
        "if(id % 999 = 0, NULL, 'D' || (id - int(id % 50 = 0))) AS detail_id",
        "sha2(string(id), 256) AS transaction_id",
    )
    return materialize(df, "details")


def test_dedup_shuffles_only_ids_for_unique_details(spark, details):
    with shuffled(spark) as baseline:
        expected = rows_of(deduplicate_by_key(details, DETAILS.key).drop("row_no"))
    with shuffled(spark) as shuffle:
        assert_same_rows(silver.deduplicate_feed(details, DETAILS), expected)
    assert shuffle.bytes < baseline.bytes / 3


@pytest.mark.parametrize(
    ("parent_key", "violations"), [("id", 3), ("nullif(id, 0)", 2)]
)
def test_bucketed_referential_integrity_check_shuffles_few_rows(
    spark, tmp_path, parent_key, violations
):
    def write_table(name, row_count, key_expr):
        df = spark.range(0, row_count, 1, 1).selectExpr(f"{key_expr} AS key")
        return write_bucketed(df, f"{tmp_path}/{name}", "key", 4)

    child = write_table("child", ROW_COUNT + 2, "nullif(id, 0)")
    parent = write_table("parent", ROW_COUNT, parent_key)
    with shuffled(spark) as shuffle:
        check_result = rows_of(
            quality.check_referential_integrity("linked", child, parent, "key")
        )
    assert check_result == [("linked", ROW_COUNT + 2, violations, False)]
    assert shuffle.rows < ROW_COUNT / 100


def test_flag_orphans_avoids_full_shuffle_without_broadcast(spark):
    child = materialize(
        spark.range(0, ROW_COUNT, 1, 2).selectExpr("id", "nullif(id % 200, 0) key"), "c"
    )
    parent = spark.range(190).toDF("key")
    with shuffled(spark) as shuffle:
        flagged_df = flag_orphans(child, child, parent, "key")
        assert_same_rows(
            flagged_df, rows_of(child.selectExpr("*", "key IS NULL OR key >= 190"))
        )
    assert shuffle.rows < ROW_COUNT / 3


@pytest.fixture(scope="module")
def facts(spark):
    """Build a fact table where one transaction in 50 has a second row."""
    df = spark.range(0, ROW_COUNT, 1, 1).selectExpr(
        "id - int(id % 50 = 1) AS number",
        "'T' || number AS transaction_id",
        "'U' || pmod(hash(number), 100) AS user_id",
        "'name of ' || user_id AS user_name",
        "'mail of ' || user_id AS user_email",
        "double(1 + number % 997) AS amount",
        "if(number % 7 = 0, 'failed', 'success') AS status",
        "date_add(DATE'2024-01-01', pmod(hash(number, 1), 90)) AS transaction_date",
        "CAST(transaction_date AS timestamp_ntz) AS transaction_at",
        "if(hash(id) % 3 = 0, 'pse', 'card') AS payment_method",
        "if(hash(id, 1) % 5 = 0, NULL, 'web') AS channel",
        "9d AS processing_time_ms",
    )
    return materialize(df.drop("number"), "facts")


@pytest.fixture(scope="module")
def id_bytes(spark, facts):
    with shuffled(spark) as shuffle:
        facts.select("transaction_id").distinct().count()
    return shuffle.bytes


def test_recount_shuffles_only_transactions_with_multiple_facts(spark, facts, id_bytes):
    with shuffled(spark) as shuffle:
        recount_df = materialize(gold_checks.recount(facts), "recount")
    method_channel_df = recount_df.filter(col("table_name") == gold.BY_METHOD_CHANNEL)
    expected = rows_of(
        gold.summarize(facts, gold.METHOD_CHANNEL_KEYS, "total_transactions")
    )
    assert_same_rows(
        method_channel_df.select("key_1", "key_2", "total_transactions"), expected
    )
    assert shuffle.bytes < 2 * id_bytes


def test_incremental_dedup_shuffles_only_rows_with_duplicate_keys(
    spark, details, tmp_path
):
    with shuffled(spark) as baseline:
        expected = rows_of(deduplicate_by_key(details, DETAILS.key))
    deduplicator = IncrementalDeduplicator(str(tmp_path), details, DETAILS.key)
    with shuffled(spark) as shuffle:
        for batch_id in range(3):
            deduplicator.update(
                batch_id, details.filter(f"pmod(hash(row_no), 3) = {batch_id}")
            )
    assert_same_rows(deduplicator.current().drop("_batch"), expected)
    assert shuffle.bytes < baseline.bytes * 2 / 3


def test_diff_rows_compares_only_candidate_matches(spark, details):
    previous_df = details.filter("row_no % 999 = 0").withColumn(
        "row_no", expr("nullif(row_no, 0)")
    )
    stored_df = as_inserts(previous_df, 0).drop("_sign")
    with shuffled(spark) as shuffle:
        changes_df = materialize(diff_rows(stored_df, details, 1), "changes")
    inserts = [
        (row_no, 1, 1) for row_no in range(ROW_COUNT) if row_no % 999 or not row_no
    ]
    assert_same_rows(
        changes_df.select("row_no", "_batch", "_sign"), [*inserts, (None, 0, -1)]
    )
    assert shuffle.rows < ROW_COUNT / 4


def test_counted_facts_shuffles_only_transactions_with_multiple_facts(
    spark, facts, id_bytes
):
    with shuffled(spark) as shuffle:
        counted_facts = gold.CountedFacts(facts)
    for build_kpi in gold.KPI_TABLES.values():
        assert_same_rows(build_kpi(counted_facts), build_kpi(facts))
    assert shuffle.bytes < 2 * id_bytes


def test_user_kpis_from_counted_facts_avoid_sort_aggregate(spark, facts):
    user_kpis_df = gold.kpi_by_user(gold.CountedFacts(facts))
    with executed_plans(spark) as plans:
        user_kpis_df.collect()
    assert user_kpis_df.dtypes == gold.kpi_by_user(facts).dtypes
    assert "SortAggregate" not in "".join(plans)


def test_merge_compares_only_candidate_matches(spark, details):
    is_stored = "detail_id IS NULL OR detail_id LIKE '%77'"
    stored_df = materialize(details.filter(is_stored), "stored")
    with shuffled(spark) as shuffle:
        new_rows = rows_of(merge._filter_new_rows(details, stored_df, DETAILS))
    assert_same_rows(details.filter(f"NOT ({is_stored})"), new_rows)
    assert shuffle.rows < ROW_COUNT * 1.5


@pytest.fixture
def one_fact(raw_layer):
    transaction = ("T1", "U1", 10.0, "success", "2024-01-01")
    return raw_layer(
        [("U1", None, None, None)], [transaction], [("D1", "T1", "card", "web", 9.0)]
    )


def test_user_kpis_store_only_required_columns(spark, one_fact, tmp_path):
    user_kpis = UserKpis(spark, str(tmp_path))
    user_kpis.apply(1, one_fact)
    assert rows_of(user_kpis.result().select("user_id", "revenue", "last_load")) == [
        ("U1", 10, 1)
    ]
    stored_columns = spark.read.parquet(f"{tmp_path}/facts/batch=1").columns
    assert not {"_ingested_at", "processing_time_ms", *gold.METHOD_CHANNEL_KEYS} & set(
        stored_columns
    )


def test_daily_kpis_store_only_required_columns(spark, one_fact, tmp_path):
    daily_kpis = DailyKpis(spark, str(tmp_path))
    daily_kpis.apply(1, one_fact)
    assert rows_of(daily_kpis.result().drop("transaction_date")) == [
        (1, 10, 10, 1, 9, 1)
    ]
    stored_columns = spark.read.parquet(f"{tmp_path}/facts/batch=1").columns
    assert not {
        "_ingested_at",
        "user_id",
        "transaction_at",
        *gold.METHOD_CHANNEL_KEYS,
    } & set(stored_columns)


def test_lookup_skips_key_ranges_for_batch_comparable_to_table_size(spark, details):
    batch_df = materialize(details.filter("row_no % 3 = 0"), "batch")
    with executed_plans(spark) as plans:
        candidates_df = find_candidate_rows(details, batch_df, "transaction_id")
    assert len(plans) == 1
    assert_same_rows(candidates_df.filter("row_no % 3 = 0"), batch_df)
    assert candidates_df.count() < ROW_COUNT / 2


def test_lookup_does_not_shuffle_keys_of_large_batch(spark, details):
    with shuffled(spark) as shuffle:
        key_filter = among(details, DETAILS.key)
    assert details.filter(key_filter).count() == ROW_COUNT
    assert shuffle.rows < ROW_COUNT / 10


def test_unmatched_monitor_does_not_shuffle_transactions_without_details(
    spark, details, tmp_path
):
    records_df = details.selectExpr(
        "*", "'U1' AS user_id", "TIMESTAMP_NTZ'2024-02-01' AS ingested_at"
    )
    job = UnmatchedMonitor(spark, str(tmp_path))
    with shuffled(spark) as shuffle:
        job.update(0, records_df, records_df.filter("row_no % 10 = 0"))
    assert_same_rows(
        job.result().select("row_no"), [(n,) for n in range(ROW_COUNT) if n % 10]
    )
    assert shuffle.rows < ROW_COUNT / 2


def test_default_anomaly_scoring_shuffles_once_and_matches_hot_key_path(
    spark, settings, facts
):
    paid_at = expr(
        "transaction_at + pmod(hash(transaction_id), 30) * INTERVAL 1 MINUTE"
    )
    payments_df = facts.withColumns(
        {"created_at": paid_at, "user_id": expr("nullif(user_id, 'U1')")}
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        with shuffled(spark) as shuffle:
            default_scores_df = materialize(score_anomalies(payments_df), "scores")
        with settings({HOT_KEY_ROWS: "200"}):
            assert_same_rows(score_anomalies(payments_df), default_scores_df)
    assert shuffle.rows < 1.1 * ROW_COUNT
