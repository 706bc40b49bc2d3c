"""Tests for the built-in reports: SQL parity, empty inputs and physical plans."""

import duckdb
import pyarrow.parquet as pq
import pytest

from paystrata.definitions import load_sql_definition
from paystrata.llm import __main__ as command_line
from paystrata.llm import queries
from paystrata.llm.staging import store
from paystrata.session import map_concurrently
from tests.comparing import assert_same_rows
from tests.plans import executed_plans

TABLES = ("documents", "labels", "benchmark")
REPORTS = list(command_line.REPORTS.values())


@pytest.mark.parametrize(
    "report", [report for report in REPORTS if load_sql_definition(report)]
)
def test_report_matches_sql_definition(spark, medium_dir, report):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(load_sql_definition(report))
    actual = report(spark, medium_dir)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def test_empty_tables_produce_empty_reports(spark, small_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    results = map_concurrently(
        spark, lambda report: report(spark, str(tmp_path)).collect(), REPORTS
    )
    assert results == [[]] * len(REPORTS)


def test_mixing_line_dedup_and_rules_avoid_python_udfs_and_cross_joins(
    spark, small_dir
):
    reports = [queries.source_mix, queries.line_dedup, queries.quality_verdicts]
    with executed_plans(spark) as plans:
        map_concurrently(
            spark, lambda report: report(spark, small_dir).collect(), reports
        )
    for operator in (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    ):
        assert not [plan for plan in plans if operator in plan]


def test_cli_writes_report(spark, small_dir, tmp_path):
    command_line.main(["quality_verdicts", small_dir, f"{tmp_path}/out"])
    num_docs = pq.read_metadata(f"{small_dir}/documents.parquet").num_rows
    assert spark.read.parquet(f"{tmp_path}/out").count() == num_docs


def test_store_leaves_session_config_unchanged(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    map_concurrently(
        spark,
        lambda num_rows: store(spark.range(num_rows), "numbers"),
        [1, 100, 10_000],
    )
    assert spark.conf.get(config_key) == "false"
