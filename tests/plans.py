"""Helpers for inspecting executed Spark plans and metrics, including intermediate writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plans executed during the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        _wait_for_listener_bus(spark)
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_id = get_last_execution_id()
    yield plans
    executions = [
        status_store.execution(i)
        for i in range(previous_id + 1, get_last_execution_id() + 1)
    ]
    descriptions = (
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )
    plans += [plan.partition("== Initial Plan ==")[0] for plan in descriptions]
    assert plans, "no statement was recorded"


def records_read(spark: SparkSession) -> int:
    """Return the cumulative number of records read from files by all tasks."""
    _wait_for_listener_bus(spark)
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return sources.head().METRIC_INPUT_RECORDS_READ().getCount()


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield the block's shuffle write metrics; ``rows`` and ``bytes`` are set on exit."""
    source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    counters = (
        source.METRIC_SHUFFLE_RECORDS_WRITTEN(),
        source.METRIC_SHUFFLE_BYTES_WRITTEN(),
    )
    baseline = [counter.getCount() for counter in counters]
    metrics = SimpleNamespace()
    yield metrics
    _wait_for_listener_bus(spark)
    metrics.rows, metrics.bytes = (
        counter.getCount() - start for counter, start in zip(counters, baseline)
    )


def _wait_for_listener_bus(spark: SparkSession) -> None:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
