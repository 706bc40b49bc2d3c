import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paystrata.session import build_session
from paystrata.sources.feeds import FEEDS, Layer
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES
from tests.datasets import EdgeCaseFeeds, to_raw_rows, write_raw

# The tests run thousands of tiny jobs, so the JVM is tuned for fast startup.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "200",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(overrides):
        original_values = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_settings


@pytest.fixture
def distributed(settings):
    """Disable partition coalescing and auto-broadcast so small tables behave like large ones."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        yield


@pytest.fixture
def all_tables_large(settings):
    """Enable hot key detection for every table, with a salting threshold of five rows per key."""
    with settings({LARGE_TABLE_BYTES: "1", HOT_KEY_ROWS: "5"}):
        yield


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema string and row tuples."""

    def build(schema, rows):
        struct_type = StructType.fromDDL(schema)
        records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
        return spark.createDataFrame(arrow_table, struct_type)

    return build


@pytest.fixture(scope="session")
def raw_layer(table):
    """Return a factory that builds raw feeds from business records in arrival order."""

    def build(users=(), transactions=(), details=(), first_row_no=1):
        records = (users, transactions, details)
        return Layer(
            *(
                table(feed.raw_schema, to_raw_rows(*rows, first_row_no=first_row_no))
                for feed, rows in zip(FEEDS, records)
            )
        )

    return build


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return EdgeCaseFeeds(seed=1).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"))
