"""Test the full refresh and serving layer against manually calculated values."""

from datetime import date, datetime

import pandas as pd
import pytest

from paystrata import cli
from paystrata.audit.queries import gold_consistency_checks
from paystrata.plans import gold, silver
from paystrata.plans.refresh import refresh
from paystrata.serving import presentation
from paystrata.session import map_concurrently
from paystrata.sources.warehouse import MissingTablesError, Warehouse
from paystrata.synthetic.defects import MISSING_USER
from tests.comparing import assert_same_rows

FIRST = datetime(2024, 1, 1, 23, 50)
LAST = datetime(2024, 2, 1, 8)
EXPECTED_TABLE_STATS = [
    ("bronze", "users", 5, None),
    ("bronze", "transactions", 10, 1520.0),
    ("bronze", "transaction_details", 9, None),
    ("silver", "users", 4, None),
    ("silver", "transactions", 5, 1390.0),
    ("silver", "transaction_details", 6, None),
    *(
        ("gold", name, rows, 2100.0)
        for name, rows in zip(gold.TABLES, (6, 1, 3, 4, 3, 5, 3))
    ),
]


def test_missing_gold_tables_raise_clear_error(spark, tmp_path):
    with pytest.raises(MissingTablesError, match="Run a refresh first"):
        presentation.load_kpis(Warehouse(spark, str(tmp_path), "never_published"))
    with pytest.raises(SystemExit, match="Run a refresh first"):
        cli.main(["report", str(tmp_path)])


def test_concurrent_queries_are_isolated_per_warehouse(spark, tmp_path):
    warehouses = [
        Warehouse(spark, f"{tmp_path}/{n}", f"neighbour_{n}") for n in range(2)
    ]
    for index, warehouse in enumerate(warehouses):
        draft = warehouse.draft()
        draft.replace("figures", spark.range(index, index + 1, 1, 1))
        warehouse.publish(draft)

    def run_query(index):
        return tuple(
            warehouses[index].sql("SELECT id, '{braces}' FROM figures").first()
        )

    assert (
        map_concurrently(spark, run_query, [0, 1] * 15)
        == [(0, "{braces}"), (1, "{braces}")] * 15
    )


def test_cli_end_to_end_from_generate_to_report(spark, tmp_path, capsys):
    raw_dir = f"{tmp_path}/raw"
    lake_args = [f"{tmp_path}/lake", "--database", "from_command_line"]
    cli.main(["generate", raw_dir])
    cli.main(["refresh", raw_dir, *lake_args])
    cli.main(["tables", *lake_args])
    cli.main(["check", *lake_args])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert "5008" in stdout and gold.BY_DAY in stdout and "linked_accounts: " in stdout
    assert "discarded" in stdout

    output_args = ["--output", f"{tmp_path}/out"]
    cli.main(["report", *lake_args, *output_args])
    cli.main(["sql", *lake_args, "SELECT * FROM gold_kpi_overall", *output_args])
    cli.main(["run", "gold_kpi_overall", f"{tmp_path}/lake/bronze", *output_args])
    overall_df = spark.read.parquet(f"{tmp_path}/out/answer")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out/gold_kpi_overall"), overall_df)
    assert spark.read.parquet(f"{tmp_path}/out/scorecard").count() == 8
    assert spark.read.parquet(f"{tmp_path}/out/evidence").count() == 10

    totals = overall_df.first()
    source_pdf = pd.concat(
        map(pd.read_csv, (tmp_path / "raw" / "transactions").glob("*.csv"))
    )
    assert totals.total_users == len(
        set(source_pdf.user_id[source_pdf.amount > 0]) - {MISSING_USER}
    )
    assert totals.total_transactions == pytest.approx(4_970, abs=5)
    assert totals.success_rate == pytest.approx(0.85 * 1.08, abs=0.025)
    assert totals.avg_processing_time_ms == pytest.approx(607, abs=15)
