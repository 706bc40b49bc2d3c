"""Staging of intermediate tables in the cluster's shared storage."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from paystrata.sources.files import create_scratch_folder
from paystrata.sources.parquet import read_table

# Neither setting affects the results of concurrent queries.
_WRITE_CONF = {
    # Delete shuffle files once a table is staged, so disk usage is bounded by the largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Let sort-merge joins reuse the bucket sort order instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

_lock = Lock()
_writers: dict[SparkSession, tuple[int, dict[str, str]]] = {}


def store(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` in shared storage, where it survives executor loss, and read it back."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with writing(spark):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return read_table(spark, path, df.schema)


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Apply the staging config, restoring the original when the session's last writer exits."""
    with _lock:
        ref_count, original_conf = _writers.get(spark) or (
            0,
            {k: spark.conf.get(k) for k in _WRITE_CONF},
        )
        _writers[spark] = ref_count + 1, original_conf
        _apply_spark_conf(spark, _WRITE_CONF)
    try:
        yield
    finally:
        with _lock:
            ref_count, original_conf = _writers.pop(spark)
            if ref_count > 1:
                _writers[spark] = ref_count - 1, original_conf
            else:
                _apply_spark_conf(spark, original_conf)


def _apply_spark_conf(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
