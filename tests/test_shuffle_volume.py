"""Test the shuffle volume and storage size of jobs. All test data is synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from paystrata.definitions import discover_queries
from paystrata.operators import lookups
from paystrata.operators.live import IncrementalDeduplicator, IncrementalAggregate
from paystrata.plans import gold, gold_checks, publishing, silver
from paystrata.plans.merge import prepare_merges
from paystrata.plans.refresh import Lake
from paystrata.sources.changelog import ChangeLog, as_inserts, as_deletes
from paystrata.sources.feeds import FEEDS, read_raw
from paystrata.sources.parquet import materialize
from paystrata.streaming.layers import FactStream
from paystrata.streaming.monitors import UnmatchedMonitor
from paystrata.streaming.summaries import SessionStream
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES
from tests.comparing import assert_same_rows
from tests.plans import executed_plans, shuffled

PAYMENT_COUNT = 20_000


@pytest.fixture(autouse=True)
def only_tiny_tables_are_small(settings):
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": "2k", LARGE_TABLE_BYTES: "4000"}
    ):
        yield


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write two weeks of raw payments for 100 users, with a second detail for 10% of payments."""
    path = tmp_path_factory.mktemp("volume")
    users_df = spark.range(100).selectExpr(
        "id",
        "'U' || id",
        "sha2('name' || id, 256)",
        "sha2('mail' || id, 256)",
        "'2023-01-01'",
    )
    transactions_df = spark.range(PAYMENT_COUNT).selectExpr(
        "id",
        "'T' || id",
        "'U' || id % 100",
        "double(1 + id % 997)",
        "if(id % 7 = 0, 'failed', 'success')",
        "string(TIMESTAMP_NTZ'2024-01-01' + id * INTERVAL 1 MINUTE)",
    )
    details_df = spark.range(PAYMENT_COUNT * 11 // 10).selectExpr(
        "id",
        "'D' || id",
        f"'T' || id % {PAYMENT_COUNT}",
        "if(id % 3 = 0, 'pse', 'card')",
        "'web'",
        "9d",
    )
    for feed, df in zip(FEEDS, (users_df, transactions_df, details_df)):
        raw_df = df.selectExpr("*", "TIMESTAMP_NTZ'2024-02-01'").toDF(*feed.raw_columns)
        raw_df.coalesce(1).write.parquet(f"{path}/{feed.raw_table}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def raw(spark, folder):
    return read_raw(spark, folder)


@pytest.fixture(scope="module")
def facts(raw):
    return materialize(gold.build_facts_from_raw(raw), "facts")


def run(df):
    df.write.format("noop").mode("overwrite").save()


def test_publish_counts_distinct_transactions_once_for_all_tables(
    spark, facts, monkeypatch
):
    recount_df = materialize(gold_checks.recount(facts), "recount")
    monkeypatch.setattr(gold_checks, "recount", lambda df: recount_df)
    with shuffled(spark) as shuffle:
        publishing.publish(facts, Lake.temporary(spark).warehouse(spark))
    assert shuffle.rows < 1.5 * PAYMENT_COUNT


def test_counted_facts_produce_same_kpis_as_plain_facts(spark, awkward_dir):
    facts_df = materialize(
        gold.build_facts_from_raw(read_raw(spark, awkward_dir)), "facts"
    )
    counted_facts = gold.CountedFacts(facts_df)
    for build_kpi in gold.KPI_TABLES.values():
        assert_same_rows(build_kpi(counted_facts), build_kpi(facts_df))


def test_silver_and_facts_shuffle_transactions_only_for_dedup(spark, raw, tmp_path):
    with shuffled(spark) as shuffle:
        run(gold.enrich(silver.build_silver(raw, str(tmp_path))))
    assert shuffle.rows < 1.1 * PAYMENT_COUNT + 3 * raw.details.count()


@pytest.mark.parametrize("name", ["with space 100%", "pattern[1]"])
def test_silver_overwrite_handles_special_characters_in_path(raw, tmp_path, name):
    for _ in range(2):
        silver_layer = silver.build_silver(raw, str(tmp_path / name))
    assert [df.count() for df in silver_layer] == [df.count() for df in raw]
    assert all((tmp_path / name / feed.name / "_SUCCESS").exists() for feed in FEEDS)


def test_layers_use_zstd_compression(spark, facts):
    draft = Lake.temporary(spark).warehouse(spark).draft()
    draft.replace(gold.FACTS, facts)
    for stored_df in (facts, draft.table(gold.FACTS)):
        assert {file.split(".")[-2] for file in stored_df.inputFiles()} == {"zstd"}


def test_recount_does_not_shuffle_transactions_repeatedly(spark, facts):
    with shuffled(spark) as shuffle:
        run(gold_checks.recount(facts))
    assert shuffle.rows < 1.5 * PAYMENT_COUNT


def test_recount_does_not_assume_one_user_per_transaction(facts):
    single_fact_df = facts.filter("detail_id = 'D5000'")
    recount_df = gold_checks.recount(
        single_fact_df.union(single_fact_df.withColumn("user_id", lit("other")))
    )
    assert [row.total_transactions for row in recount_df.collect()] == [1] * 7


def test_fact_stream_does_not_shuffle_history_for_scattered_keys(
    spark, raw, facts, tmp_path
):
    job = FactStream(spark, str(tmp_path), raw.users)
    is_late = col("row_no") % 8 == 0
    job.update(0, raw.transactions.filter(~is_late), raw.details.filter(~is_late))
    with shuffled(spark) as shuffle:
        job.update(1, raw.transactions.filter(is_late), raw.details.filter(is_late))
    assert shuffle.rows < 2.5 * PAYMENT_COUNT
    assert_same_rows(job.result(), facts)


@pytest.mark.parametrize("most_bits", [64, 2**29])
def test_key_bitmap_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_bits
):
    monkeypatch.setattr(lookups, "MAX_SIEVE_BITS", most_bits)
    df = spark.range(PAYMENT_COUNT).selectExpr("id", "nullif(id, 0) AS key")
    is_match = "id % 4 = 0"
    candidates_df, excluded_df = lookups.split_by_key_bitmap(
        df, df.filter(is_match).selectExpr("int(key)"), ["key"]
    )
    assert excluded_df.filter(is_match).isEmpty()
    assert_same_rows(candidates_df.union(excluded_df), df)


def test_changelog_read_with_few_deletes_shuffles_few_rows(spark, tmp_path):
    df = spark.range(PAYMENT_COUNT).selectExpr("xxhash64(id) AS key")
    changelog = ChangeLog(str(tmp_path), df, ["key"])
    changelog.commit(0, as_inserts(df, 0))
    changelog.commit(1, as_deletes(changelog.current().filter("key % 20 = 0")))
    with shuffled(spark) as shuffle:
        assert_same_rows(changelog.current().select("key"), df.filter("key % 20 != 0"))
    assert shuffle.rows < PAYMENT_COUNT / 4


def test_batch_with_all_users_does_not_shuffle_unaffected_sessions(
    spark, raw, tmp_path
):
    job = SessionStream(spark, str(tmp_path), raw.users)
    is_late = col("row_no") % 41 == 0
    job.update(0, raw.transactions.filter(~is_late))
    with shuffled(spark) as shuffle:
        job.update(1, raw.transactions.filter(is_late))
    assert shuffle.rows < 0.75 * PAYMENT_COUNT
    assert job.result().count() == PAYMENT_COUNT


@pytest.mark.usefixtures("distributed")
def test_hot_placeholder_key_adds_no_extra_shuffle(spark, settings, raw, facts):
    orphans_df = raw.details.withColumns(
        {"detail_id": expr("'stray' || row_no"), "transaction_id": lit("unknown")}
    )
    details_df = materialize(raw.details.union(orphans_df), "details")
    with settings({HOT_KEY_ROWS: "5000"}), shuffled(spark) as shuffle:
        assert_same_rows(
            gold.build_facts_from_raw(raw._replace(details=details_df)), facts
        )
    assert shuffle.rows < 1.1 * PAYMENT_COUNT + 2 * details_df.count()


def test_changelog_stores_sorted_keys_in_about_one_byte_each(spark, tmp_path):
    df = spark.range(0, PAYMENT_COUNT, 1, 1).selectExpr(
        "format_string('T%010d', id) AS key"
    )
    ChangeLog(str(tmp_path), df, ["key"]).commit(0, as_inserts(df, 0))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 2 * PAYMENT_COUNT
    )


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_series",
        "report_findings",
        "report_series",
        "report_tables",
        "gold_adhoc_sql",
    ],
)
def test_serving_queries_shuffle_few_rows_per_payment(spark, folder, name):
    with shuffled(spark) as shuffle:
        run(discover_queries()[name](spark, folder))
    assert shuffle.rows < 7 * PAYMENT_COUNT


def test_prepare_merges_shuffles_less_than_half_of_silver_build(spark, raw, tmp_path):
    with shuffled(spark) as build_shuffle:
        silver.build_silver(raw, str(tmp_path))
    with shuffled(spark) as prepare_shuffle:
        prepare_merges(raw, str(tmp_path))
    assert prepare_shuffle.bytes < build_shuffle.bytes / 2


def test_incremental_dedup_shuffles_batch_but_not_history(spark, raw, tmp_path):
    deduplicator = IncrementalDeduplicator(
        str(tmp_path), raw.transactions, "transaction_id"
    )
    is_late = "row_no % 8 = 0"
    deduplicator.update(0, raw.transactions.filter(f"NOT {is_late}"))
    with shuffled(spark) as shuffle:
        deduplicator.update(1, raw.transactions.filter(is_late))
    assert shuffle.rows < 3 * PAYMENT_COUNT / 8
    assert_same_rows(deduplicator.current().drop("_batch"), raw.transactions)


def test_key_ranges_are_computed_without_counting_every_prefix(spark, raw):
    with executed_plans(spark) as plans:
        key_filter = lookups.among(raw.transactions, "transaction_id")
    assert len(plans) <= 3 and "approx_count_distinct" not in "".join(plans)
    assert raw.transactions.filter(key_filter).count() == PAYMENT_COUNT


def test_few_affected_groups_use_map_side_aggregation(spark, tmp_path):
    df = spark.range(PAYMENT_COUNT).selectExpr("xxhash64(id) AS key", "id % 10 AS day")
    source = ChangeLog(f"{tmp_path}/source", df, ["key"])
    daily_counts = IncrementalAggregate(
        f"{tmp_path}/days", source, ["day"], lambda rows: rows.groupBy("day").count()
    )
    for batch_id in range(2):
        source.commit(
            batch_id, as_inserts(df.filter(f"pmod(key, 2) = {batch_id}"), batch_id)
        )
        with shuffled(spark) as shuffle:
            daily_counts.update(batch_id)
        assert shuffle.rows < PAYMENT_COUNT / 20
    assert_same_rows(
        daily_counts.current().drop("_batch"),
        [(day, PAYMENT_COUNT // 10) for day in range(10)],
    )


def test_details_are_not_replicated_across_adjacent_days(spark, raw, tmp_path):
    def shift_ingested_at(df, offset_days):
        ingested_at = expr(
            f"ingested_at + (row_no % 100 + {offset_days}) * INTERVAL 1 DAY"
        )
        return df.filter(col("row_no") < PAYMENT_COUNT).withColumn(
            "ingested_at", ingested_at
        )

    job = UnmatchedMonitor(spark, str(tmp_path))
    with shuffled(spark) as shuffle:
        job.update(
            0,
            shift_ingested_at(raw.transactions, "0"),
            shift_ingested_at(raw.details, "row_no % 7 - 3"),
        )
    assert shuffle.rows < 4.5 * PAYMENT_COUNT
    expected_unmatched = [
        (row_no,) for row_no in range(PAYMENT_COUNT) if abs(row_no % 7 - 3) > 1
    ]
    assert_same_rows(job.result().select("row_no"), expected_unmatched)


def test_user_names_are_not_shuffled_per_transaction(spark, facts):
    with executed_plans(spark) as plans, shuffled(spark) as shuffle:
        run(gold.kpi_by_user(facts))
    assert shuffle.bytes < 25 * PAYMENT_COUNT and "".join(plans).count("FileScan") == 1


@pytest.mark.usefixtures("distributed")
def test_anomaly_scores_shuffle_few_bytes_per_payment(spark, settings, folder):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "8k"}), shuffled(
        spark
    ) as shuffle:
        run(discover_queries()["payment_anomaly_scores"](spark, folder))
    assert shuffle.bytes < 190 * PAYMENT_COUNT
