"""Entry points that run the layer jobs on a folder of raw tables and write to a scratch folder."""

from contextlib import suppress
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from paystrata.functions.dates import timestamp_literal
from paystrata.operators.reshape import union_labelled
from paystrata.plans import gold, gold_checks, publishing, quality, silver
from paystrata.plans.incremental import DailyKpis, IncrementalKpis, UserKpis
from paystrata.plans.inputs import read_facts
from paystrata.plans.merge import merge_delivery, prepare_merges
from paystrata.plans.refresh import Lake, refresh
from paystrata.session import map_concurrently, run_concurrently
from paystrata.sources.feeds import (
    DETAILS,
    FEEDS,
    TRANSACTIONS,
    USERS,
    Feed,
    Layer,
    read_layer,
    read_raw,
)
from paystrata.sources.files import escape_glob, create_scratch_folder
from paystrata.sources.parquet import materialize, read_table, write_table
from paystrata.synthetic.generator import write_delivery

EARLIER_REFRESH_CUTOFF = date(2024, 10, 1)
LOAD_BOUNDARIES = (date(2025, 1, 1), date(2025, 3, 1))


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver users, deduplicated by id so that joins never duplicate a payment."""
    return _store_silver(silver.clean_users(read_raw(spark, data_dir).users), USERS)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver transactions, the only transactions that downstream metrics may include.

    An id is kept if its earliest row has a positive amount, an allowed status and a known user.
    """
    raw = read_raw(spark, data_dir)
    return _store_silver(
        silver.clean_transactions(raw.transactions, raw.users), TRANSACTIONS
    )


def silver_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver details, deduplicated by id and limited to transactions in Silver.

    Payment method and channel are lowercased so that case variants group together.
    """
    raw = read_raw(spark, data_dir)
    transactions = silver.clean_transactions(raw.transactions, raw.users)
    return _store_silver(silver.clean_details(raw.details, transactions), DETAILS)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full Silver layer and return each table's row counts before and after cleaning.

    A spike in ``discarded`` is the first sign of a broken feed.
    """
    raw = read_raw(spark, data_dir)
    return quality.row_audit(
        raw, silver.build_silver(raw, create_scratch_folder(spark, "silver"))
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate Silver before it feeds Gold, and report the quality of the raw input.

    Returns four check results each for the raw and stored Silver tables. Only Silver failures raise.
    """
    raw = read_raw(spark, data_dir)
    silver_layer = silver.build_silver(raw, create_scratch_folder(spark, "silver"))
    checks = {
        "raw": quality.check_layer(raw),
        "silver": quality.check_layer(silver_layer),
    }
    check_results = materialize(union_labelled(checks, "layer"), "verdicts")
    quality.enforce(check_results.filter(col("layer") == "silver"))
    return check_results


def gold_transactions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per cleaned detail, so that KPIs need not repeat the joins.

    A transaction with several details repeats its amount, and one with none has no row.
    """
    return read_facts(spark, data_dir)


def gold_kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all facts into one row of headline KPIs for the dashboard."""
    return _kpi_table(spark, data_dir, gold.OVERALL)


def gold_kpi_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for each user in the fact table, used to rank users."""
    return _kpi_table(spark, data_dir, gold.BY_USER)


def gold_kpi_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per payment method, sorted by amount descending, to compare gateways."""
    return _dimension_kpi_table(spark, data_dir, gold.BY_METHOD)


def gold_kpi_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per channel, sorted by amount descending, to compare how users pay."""
    return _dimension_kpi_table(spark, data_dir, gold.BY_CHANNEL)


def gold_kpi_by_method_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs per method and channel, highest failure rate first, to find payment friction."""
    return _kpi_table(spark, data_dir, gold.BY_METHOD_CHANNEL)


def gold_kpi_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for each day in the fact table, sorted by date. Feeds the monthly trend."""
    return _kpi_table(spark, data_dir, gold.BY_DAY)


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, publish Gold from it, and summarize each table in the catalog.

    The seven ``amount_sum`` values are equal if no rows were lost or duplicated.
    """
    lake = Lake.temporary(spark)
    warehouse = lake.warehouse(spark)
    silver_layer = silver.build_silver(read_raw(spark, data_dir), lake.silver)
    publishing.publish(gold.enrich(silver_layer), warehouse)
    return quality.summarize_tables(warehouse.tables())


def gold_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published metrics have changed since the end of 2024, and by how much.

    Refreshes Gold from the rows ingested by then, then from all rows. Both versions stay readable.
    """
    raw = read_raw(spark, data_dir)
    lake = Lake.temporary(spark)
    refresh(spark, _ingested_between(raw, None, LOAD_BOUNDARIES[0]), lake)
    refresh(spark, raw, lake)
    warehouse = lake.warehouse(spark)
    old_tables, new_tables = (
        warehouse.open(version).tables() for version in warehouse.versions()
    )
    return gold_checks.find_restatements(old_tables, new_tables)


def delivery_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a CSV round trip for record loss and reconcile row counts across the layers.

    Exports the raw tables to CSV and refreshes from those files. Returns one row of counts per feed.
    """
    sorted_raw = Layer(*(df.orderBy("row_no") for df in read_raw(spark, data_dir)))
    lake = Lake.temporary(spark)
    refresh(
        spark,
        write_delivery(sorted_raw, create_scratch_folder(spark, "delivery")),
        lake,
    )
    facts = lake.warehouse(spark).open().table(gold.FACTS)
    audit = read_table(spark, lake.row_audit)
    return quality.reconcile_row_counts(read_layer(spark, lake.bronze), audit, facts)


def full_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash to show that a refresh recovers without manual cleanup.

    Completes one refresh, interrupts a second between the facts and KPI stages, then resumes it.
    Returns the row count and total amount of each of the ten resulting tables.
    """
    raw = read_raw(spark, data_dir)
    lake = Lake.temporary(spark)

    def stop_before_kpis(stage: str) -> None:
        if stage == "kpis":
            raise InterruptedError("Stopped for the recovery drill")

    refresh(
        spark,
        _ingested_between(raw, None, EARLIER_REFRESH_CUTOFF),
        lake,
        run_id="earlier",
    )
    with suppress(InterruptedError):
        refresh(spark, raw, lake, run_id="latest", before_stage=stop_before_kpis)
    return refresh(spark, raw, lake, run_id="latest")


def gold_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily KPIs over three incremental loads instead of recomputing all history.

    The result equals ``gold_kpi_by_day``. ``last_load`` is the latest load among a day's facts.
    """
    return _run_incremental_loads(
        DailyKpis(spark, create_scratch_folder(spark, "daily-kpis")), data_dir
    )


def gold_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert per-user totals over three incremental loads, leaving unaffected users unchanged.

    The metrics equal those of ``gold_kpi_by_user``. ``last_load`` is the user's latest load.
    """
    return _run_incremental_loads(
        UserKpis(spark, create_scratch_folder(spark, "user-kpis")), data_dir
    )


def _store_silver(df: DataFrame, feed: Feed) -> DataFrame:
    return write_table(
        df, f"{create_scratch_folder(df.sparkSession, 'silver')}/{feed.name}"
    )


def _kpi_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    facts = read_facts(spark, data_dir, keep_salt=name == gold.BY_USER)
    return gold.sort_for_display(name, gold.KPI_TABLES[name](facts))


def _dimension_kpi_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = gold.select_dimension_inputs(
        read_facts(spark, data_dir), *gold.KPI_KEYS[name]
    )
    return gold.sort_for_display(
        name, gold.KPI_TABLES[name](materialize(inputs, "facts"))
    )


def _with_origin(layer: Layer, origin: str) -> Layer:
    return Layer(*(df.withColumn("origin", lit(origin)) for df in layer))


def _ingested_between(raw: Layer, start: date | None, end: date | None) -> Layer:
    start_filter = (
        col("ingested_at") >= timestamp_literal(start) if start else lit(True)
    )
    end_filter = col("ingested_at") < timestamp_literal(end) if end else lit(True)
    return Layer(*(df.filter(start_filter & end_filter) for df in raw))


def _run_incremental_loads(table: IncrementalKpis, data_dir: str) -> DataFrame:
    raw = read_raw(table.spark, data_dir)
    for load_id, (start, end) in enumerate(
        pairwise((None, *LOAD_BOUNDARIES, None)), start=1
    ):
        table.apply(load_id, _ingested_between(raw, start, end))
    return table.result()
