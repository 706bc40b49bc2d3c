"""The full refresh: Bronze, Silver, quality checks, facts and KPIs, resumable at any stage.

Each stage reads persisted upstream output. Silver is validated before Gold is written, and Gold
before it is published. Until then, and after any failure, readers see the previous Gold version.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from paystrata.operators.reshape import union_labelled
from paystrata.plans import bronze, gold, publishing, quality, silver
from paystrata.session import run_concurrently
from paystrata.sources.delivery import Delivery
from paystrata.sources.feeds import Layer, read_layer
from paystrata.sources.files import read_text, create_scratch_folder, write_text
from paystrata.sources.parquet import write_table
from paystrata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "checks", "facts", "kpis")


@dataclass(frozen=True)
class Lake:
    """The root folder of the three layers and the catalog database for the Gold tables."""

    folder: str
    database: str = "gold"

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create a lake in a scratch folder with a unique database name."""
        return cls(create_scratch_folder(spark, "lake"), database=f"gold_{uuid4().hex}")

    @property
    def bronze(self) -> str:
        return f"{self.folder}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.folder}/silver"

    @property
    def row_audit(self) -> str:
        """Path to the table of input, output and discarded row counts from the latest refresh."""
        return f"{self.folder}/row_audit"

    @property
    def progress(self) -> str:
        return f"{self.folder}/_progress"

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(spark, f"{self.folder}/gold", self.database)


def refresh(
    spark: SparkSession,
    source: Delivery | Layer,
    lake: Lake,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
    before_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Rebuild the lake from CSV files or raw tables and return a summary of the stored tables.

    The current stage is checkpointed in the lake. An unfinished run restarted with the same
    ``run_id`` resumes at that stage; any other run starts over. The ``before_stage`` callback
    receives each stage's name before it runs and can abort the run by raising.
    """
    warehouse = lake.warehouse(spark)
    draft = warehouse.draft()
    is_file_source = isinstance(source, Delivery)
    layers: dict[str, Layer] = {}

    def get_layer(folder: str) -> Layer:
        return layers.get(folder) or read_layer(spark, folder)

    def ingest_bronze() -> None:
        if is_file_source:
            layers[lake.bronze] = bronze.land(spark, source, lake.bronze, loaded_at)

    def get_raw() -> Layer:
        return get_layer(lake.bronze) if is_file_source else source

    def write_silver() -> None:
        layers[lake.silver] = silver.build_silver(get_raw(), lake.silver)

    def write_audit() -> None:
        counts = write_table(
            quality.row_audit(get_raw(), get_layer(lake.silver)), lake.row_audit
        )
        for row in counts.collect():
            log.info("%s: %d rows in, %d out, %d discarded", *row)

    def run_checks() -> None:
        cleaned = get_layer(lake.silver)
        run_concurrently(
            spark, write_audit, lambda: quality.enforce(quality.check_layer(cleaned))
        )

    def write_facts() -> None:
        draft.replace(gold.FACTS, gold.enrich(get_layer(lake.silver)))

    def publish_kpis() -> None:
        if gold.FACTS in draft.names():
            publishing.finalize_and_publish(draft, warehouse)
        else:
            # The run was interrupted just after publishing, so only the catalog can be stale.
            warehouse.register(warehouse.open())

    steps = list(
        zip(
            STAGES, (ingest_bronze, write_silver, run_checks, write_facts, publish_kpis)
        )
    )
    for stage, step in steps[_count_completed_stages(spark, lake, run_id) :]:
        write_text(spark, lake.progress, f"{stage} {run_id or ''}")
        if before_stage:
            before_stage(stage)
        log.info("Refreshing %s: %s", lake.folder, stage)
        step()
    write_text(spark, lake.progress, "")

    layer_tables = (
        {"bronze": get_layer(lake.bronze).by_name()} if is_file_source else {}
    )
    layer_tables |= {
        "silver": get_layer(lake.silver).by_name(),
        "gold": warehouse.tables(),
    }
    summaries = {
        layer: quality.summarize_tables(tables)
        for layer, tables in layer_tables.items()
    }
    return union_labelled(summaries, "layer").drop("column_count")


def _count_completed_stages(spark: SparkSession, lake: Lake, run_id: str | None) -> int:
    stage, _, interrupted_run_id = read_text(spark, lake.progress).partition(" ")
    return STAGES.index(stage) if run_id and run_id == interrupted_run_id else 0
