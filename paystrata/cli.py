"""Command-line interface: ``python -m paystrata --help``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from paystrata.definitions import discover_queries
from paystrata.plans import gold, gold_checks, quality
from paystrata.plans.refresh import Lake, refresh
from paystrata.serving import insights, presentation
from paystrata.session import build_session
from paystrata.sources.csv_files import AmbiguousCsvError
from paystrata.sources.delivery import Delivery
from paystrata.sources.parquet import read_table, write_table
from paystrata.sources.warehouse import MissingTablesError, Version
from paystrata.synthetic.generator import generate_feeds, write_delivery

Tables = Mapping[str, DataFrame]

_EXPECTED_ERRORS = (
    AmbiguousCsvError,
    FileNotFoundError,
    MissingTablesError,
    quality.QualityError,
)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and display or write its result tables."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("paystrata").setLevel(logging.INFO)
    try:
        tables = options.action(build_session(options.master), options)
    except _EXPECTED_ERRORS as error:
        raise SystemExit(str(error)) from error
    for name, table in tables.items():
        if options.output:
            write_table(table, f"{options.output}/{name}")
        else:
            print(name)
            table.show(options.rows, truncate=60)


def _generate(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Write seeded CSV feeds with known defects."""
    feeds = generate_feeds(spark, options.users, options.transactions, options.seed)
    write_delivery(feeds, options.delivery)
    return {
        "generated": quality.summarize_tables(feeds.by_name()).select(
            "table_name", "row_count"
        )
    }


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Ingest a directory of CSV files into Bronze, then build Silver and validated Gold tables."""
    delivery = Delivery(options.delivery, multiline=options.multiline)
    summary = refresh(spark, delivery, _get_lake(options), options.run_id)
    return {
        "refreshed": summary,
        "row_audit": read_table(spark, _get_lake(options).row_audit),
    }


def _check(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Reconcile the published KPI tables with the fact table by key and fail on any mismatch."""
    gold_checks.enforce(_open_gold(spark, options).tables())
    return {}


def _changes(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """List the metrics changed by the latest refresh."""
    latest = _open_gold(spark, options)
    previous = _get_lake(options).warehouse(spark).open(latest.number - 1)
    return {
        "changes": gold_checks.find_restatements(previous.tables(), latest.tables())
    }


def _tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """List the published Gold tables."""
    return {"tables": quality.summarize_tables(_open_gold(spark, options).tables())}


def _sql(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Run a SQL query against the published Gold tables."""
    return {"answer": _open_gold(spark, options).sql(options.question)}


def _report(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Build the metrics, tables, chart series and findings for the dashboard and report."""
    kpis = presentation.load_kpis(_get_lake(options).warehouse(spark))
    return {
        "scorecard": presentation.scorecard(kpis[gold.OVERALL]),
        "findings": presentation.format_insights(kpis),
        "evidence": presentation.findings(kpis),
        "report_tables": presentation.report_tables(kpis),
        "friction_matrix": insights.friction_matrix(kpis[gold.BY_METHOD_CHANNEL]),
        "dashboard_series": presentation.dashboard_series(kpis),
        "report_series": presentation.report_series(kpis),
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Run one of the listed queries on a directory of Bronze or raw tables."""
    query = discover_queries()[options.query]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    return {
        options.query: query(
            spark, options.data, *([options.output] if accepts_output_dir else [])
        )
    }


def _get_lake(options: argparse.Namespace) -> Lake:
    return Lake(options.lake, options.database)


def _open_gold(spark: SparkSession, options: argparse.Namespace) -> Version:
    return _get_lake(options).warehouse(spark).open()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="paystrata", description="Payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-to-run queries.")

    def add_command(name: str, action, *positionals: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for positional in positionals:
            choices = discover_queries() if positional == "query" else None
            command.add_argument(
                positional, choices=choices, metavar=positional.upper()
            )
        if "lake" in positionals:
            command.add_argument(
                "--database", default="gold", help="catalog database for Gold"
            )
        command.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        command.add_argument(
            "--output", help="store results as Parquet below this folder"
        )
        command.add_argument(
            "--rows", type=int, default=30, help="rows shown without --output"
        )
        return command

    generate_parser = add_command("generate", _generate, "delivery")
    generate_parser.add_argument("--users", type=int, default=500)
    generate_parser.add_argument("--transactions", type=int, default=5_000)
    generate_parser.add_argument("--seed", type=int, default=42)
    refresh_parser = add_command("refresh", _refresh, "delivery", "lake")
    refresh_parser.add_argument("--run-id", help="resume this run if it stopped before")
    refresh_parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        help="whether records can span lines (default: find out for each file)",
    )
    add_command("check", _check, "lake")
    add_command("changes", _changes, "lake")
    add_command("tables", _tables, "lake")
    add_command("sql", _sql, "lake", "question")
    add_command("report", _report, "lake")
    add_command("run", _run, "query", "data")
    return parser
