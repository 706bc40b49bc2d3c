"""Test query plan properties that only matter on a cluster."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when, xxhash64

from paystrata.definitions import discover_queries, load_sql_definition
from paystrata.operators.joins import join_parent
from paystrata.operators.skew import find_hot_keys
from paystrata.plans import gold, silver
from paystrata.plans.inputs import read_facts
from paystrata.serving.queries import top_users_by_revenue
from paystrata.sources import files
from paystrata.sources.feeds import Layer, read_raw
from paystrata.sources.parquet import materialize
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.plans import executed_plans


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@pytest.fixture
def skewed(spark, medium_dir):
    """Assign a third of transactions to one user and a third of details to one transaction."""

    def with_hot_key(df, column, value):
        is_hot = pmod(xxhash64("row_no"), lit(3)) == 0
        return df.withColumn(column, when(is_hot, value).otherwise(col(column)))

    raw = read_raw(spark, medium_dir)
    return Layer(
        raw.users,
        with_hot_key(raw.transactions, "user_id", "U000000001"),
        with_hot_key(raw.details, "transaction_id", "T0000000100"),
    )


@pytest.mark.usefixtures("distributed")
def test_salting_reduces_skew_in_both_joins_without_aqe(settings, skewed):
    def max_partition_fraction(df):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
        return max(sizes) / sum(sizes)

    unsalted_rows = rows_of(gold.build_facts_from_raw(skewed))
    with settings({"spark.sql.adaptive.enabled": "false"}):
        assert max_partition_fraction(silver.build_payments(skewed)) > 1 / 3
        assert max_partition_fraction(gold.build_facts_from_raw(skewed)) > 1 / 3
        with settings({LARGE_TABLE_BYTES: "1", HOT_KEY_ROWS: "100"}):
            assert max_partition_fraction(silver.build_payments(skewed)) < 1.5 / 8
            assert max_partition_fraction(gold.build_facts_from_raw(skewed)) < 1.5 / 8
            assert_same_rows(gold.build_facts_from_raw(skewed), unsalted_rows)


@pytest.mark.usefixtures("all_tables_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results_with_null_hot_key(table, how):
    keys = ["hot", None, "hot orphan"] * 20 + ["cold", "cold orphan"]
    child = table("id int, key string", enumerate(keys))
    parent = table("key string, value int", [("hot", 1), (None, 2), ("cold", 3)])
    hot_keys = find_hot_keys(child, "key", spread_by="id")
    assert hot_keys.salts == {"hot": 4, None: 4, "hot orphan": 4}
    salted_df = join_parent(child, parent, ["key"], how, hot=hot_keys)
    assert_same_rows(salted_df, join_parent(child, parent, ["key"], how))


@pytest.mark.usefixtures("distributed")
def test_aqe_handles_skew_in_both_joins_when_salting_is_insufficient(settings, skewed):
    with settings(
        {
            LARGE_TABLE_BYTES: "1",
            HOT_KEY_ROWS: "5000",
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    ):
        method_channel_df = gold.kpi_by_method_channel(
            gold.build_facts_from_raw(skewed)
        )
        method_channel_df.collect()
        assert get_executed_plan(method_channel_df).count("Join(skew=true)") == 2


@pytest.mark.usefixtures("distributed", "all_tables_large")
@pytest.mark.parametrize("name", ["masked_test_copy", "kpi_cube"])
def test_running_query_recovers_from_lost_shuffle_output(spark, small_dir, name):
    spark_env = spark.sparkContext._jsc.sc().env()
    query = discover_queries()[name]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            lambda: assert_matches_sql(
                query(spark, small_dir), small_dir, load_sql_definition(query)
            )
        )
        for _ in range(3):
            wait([future], timeout=1.5)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    future.result()


@pytest.mark.usefixtures("distributed")
def test_facts_without_hot_keys_take_five_shuffles(spark, small_dir):
    assert get_executed_plan(read_facts(spark, small_dir)).count("Exchange") == 5


@pytest.mark.usefixtures("distributed")
@pytest.mark.parametrize("name", [gold.BY_METHOD, gold.BY_CHANNEL])
def test_tables_with_median_run_fact_joins_once(spark, small_dir, name):
    with executed_plans(spark) as plans:
        discover_queries()[name](spark, small_dir).collect()
    assert re.findall(r"Join \[(\w+_id)", "".join(plans)) == [
        "user_id",
        "transaction_id",
    ]


def test_partial_dedup_runs_before_shuffle(spark, small_dir):
    plan = get_executed_plan(read_facts(spark, small_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3


def test_scans_prune_unused_columns(spark, settings, small_dir):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(gold.kpi_by_channel(read_facts(spark, small_dir)))
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert "channel" in read_schemas
    assert not re.search(
        "name|email|created_at|ingested_at|payment_method", read_schemas
    )


def test_top_users_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(top_users_by_revenue(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    stored_df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(files.CHECKPOINT_SETTING) in file
        for file in stored_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=files.CHECKPOINT_SETTING):
        files.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "anything"
        )
