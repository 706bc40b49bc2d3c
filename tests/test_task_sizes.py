"""Test that task count scales with input while task size stays bounded. All test data is synthetic."""

import re

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from paystrata.operators.dedup import repeated_keys
from paystrata.plans import gold, publishing
from paystrata.plans.queries import gold_kpi_by_user
from paystrata.plans.refresh import Lake
from paystrata.sources.feeds import FEEDS, read_raw
from paystrata.sources.parquet import materialize
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES, TASK_ROWS
from tests.comparing import assert_same_rows, rows_of
from tests.plans import executed_plans, shuffled

PAYMENT_COUNT = 8_000
ROWS_PER_TASK = 700
LARGE_TABLE_SETTINGS = {
    LARGE_TABLE_BYTES: "1",
    HOT_KEY_ROWS: "100",
    TASK_ROWS: str(ROWS_PER_TASK),
}

pytestmark = pytest.mark.usefixtures("distributed")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write raw feeds with 20% of payments on one user, null IDs and duplicate IDs (one a hot key)."""
    path = tmp_path_factory.mktemp("task-sizes")
    users_df = spark.range(1_030).selectExpr(
        "id",
        "'U' || nullif(id % 1000, 7)",
        "sha2('name' || id, 512)",
        "'mail'",
        "'2023-01-01'",
    )
    transactions_df = spark.range(PAYMENT_COUNT + 500).selectExpr(
        "id",
        f"'T' || if(id < {PAYMENT_COUNT}, id, if(id % 2 = 0, 5, NULL))",
        "'U' || if(id % 5 = 0, 0, nullif(id % 1009, 3))",
        "double(id % 997) / 4",
        "if(id % 7 = 0, 'failed', 'success')",
        "if(id % 5 > 0 AND id % 1009 = 7, 'no date', string(date_add('2024-01-01', int(id % 90))))",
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


def partition_counts(plans, key):
    return {
        int(n)
        for n in re.findall(rf"hashpartitioning\({key}#[^)]* (\d+)\)", "".join(plans))
    }


def test_facts_are_joined_in_tasks_of_bounded_size(spark, settings, raw, facts):
    with settings(LARGE_TABLE_SETTINGS):
        joined_df = gold.build_facts_from_raw(raw).withColumn(
            "task", spark_partition_id()
        )
        with executed_plans(spark) as plans:
            joined_df = materialize(joined_df, "joined")
    assert_same_rows(joined_df.drop("task"), facts)
    assert (
        max(size for _, size in rows_of(joined_df.groupBy("task").count()))
        < ROWS_PER_TASK
    )
    assert (
        max(partition_counts(plans, "transaction_id"))
        > 2 * PAYMENT_COUNT / ROWS_PER_TASK
    )


@pytest.mark.parametrize("hot_rows", ["100", "1000"])
def test_duplicate_keys_are_counted_in_tasks_of_bounded_size(
    spark, settings, raw, hot_rows
):
    with settings({**LARGE_TABLE_SETTINGS, HOT_KEY_ROWS: hot_rows}), executed_plans(
        spark
    ) as plans:
        duplicate_keys_df = repeated_keys(raw.transactions, "transaction_id")
    assert_same_rows(duplicate_keys_df, [("T5",), (None,)])
    assert (
        max(partition_counts(plans, "transaction_id")) > PAYMENT_COUNT / ROWS_PER_TASK
    )


def test_publish_checks_for_duplicate_transactions_once(spark, settings, facts):
    with settings(LARGE_TABLE_SETTINGS), executed_plans(spark) as plans:
        publishing.publish(facts, Lake.temporary(spark).warehouse(spark))
    assert sum("_copies" in plan for plan in plans) == 1


def test_salted_join_shuffles_user_names_once(spark, settings, raw):
    def measure_shuffle_bytes(*columns):
        with shuffled(spark) as shuffle:
            joined_df.select(*columns).write.format("noop").mode("overwrite").save()
        return shuffle.bytes

    with shuffled(spark) as baseline:
        raw.users.select("name").repartition(8).collect()
    with settings(LARGE_TABLE_SETTINGS):
        joined_df = gold.build_facts_from_raw(raw)
        assert (
            measure_shuffle_bytes("user_id", "user_name")
            - measure_shuffle_bytes("user_id")
            < 1.5 * baseline.bytes
        )


def test_transaction_counts_reuse_join_partitioning(
    spark, settings, folder, raw, facts
):
    with settings(LARGE_TABLE_SETTINGS):
        with shuffled(spark) as join_shuffle:
            materialize(gold.build_facts_from_raw(raw), "facts")
        with shuffled(spark) as total_shuffle:
            user_kpis_df = materialize(gold_kpi_by_user(spark, folder), "users")
    expected_df = gold.kpi_by_user(facts)
    assert user_kpis_df.dtypes == expected_df.dtypes
    assert_same_rows(user_kpis_df, expected_df)
    assert total_shuffle.rows - join_shuffle.rows < PAYMENT_COUNT / 4


def test_transaction_split_across_salts_is_counted_once(settings, raw):
    skewed_id = expr("if(row_no % 4 = 0, 'T10', transaction_id)")
    skewed = raw._replace(details=raw.details.withColumn("transaction_id", skewed_id))
    expected = rows_of(gold.kpi_by_user(gold.build_facts_from_raw(skewed)))
    with settings(LARGE_TABLE_SETTINGS):
        assert_same_rows(
            gold.kpi_by_user(gold.build_facts_from_raw(skewed, keep_salt=True)),
            expected,
        )
