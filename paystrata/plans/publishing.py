"""Publish the Gold layer. Readers see the previous version until the new one passes validation."""

from pyspark.sql import DataFrame

from paystrata.plans import gold, gold_checks
from paystrata.session import map_concurrently, run_concurrently
from paystrata.sources.parquet import materialize
from paystrata.sources.warehouse import Version, Warehouse


def publish(facts: DataFrame, warehouse: Warehouse) -> Version:
    """Publish the fact table and the six KPI tables as the next version."""
    draft = warehouse.draft()
    draft.replace(gold.FACTS, facts)
    finalize_and_publish(draft, warehouse)
    return draft


def finalize_and_publish(draft: Version, warehouse: Warehouse) -> None:
    """Write the KPI tables to a draft and publish it if they reconcile with its fact table."""
    facts = gold.CountedFacts(draft.table(gold.FACTS))

    def write_kpi_table(name: str) -> None:
        draft.replace(name, gold.KPI_TABLES[name](facts))

    def write_all_kpis() -> None:
        map_concurrently(draft.spark, write_kpi_table, gold.KPI_TABLES)

    def compute_control_totals() -> DataFrame:
        return materialize(gold_checks.recount(facts), "recount")

    control_totals, _ = run_concurrently(
        draft.spark, compute_control_totals, write_all_kpis
    )
    gold_checks.enforce(draft.tables(), control_totals)
    warehouse.publish(draft)
