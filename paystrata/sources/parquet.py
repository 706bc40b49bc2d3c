"""Read and write persistent and temporary Parquet tables."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from paystrata.sources.files import escape_glob, qualify_path, create_scratch_folder
from paystrata.tuning import estimated_bytes

# The marker file created by a successful write, and the writer option that enables it.
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
COMPRESSION_OPTIONS = {"compression": "zstd"}

_BUCKET_BYTES = 16 * 2**20


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. An explicit schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(escape_glob(path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame backed by the written files."""
    df.write.options(**COMPRESSION_OPTIONS).parquet(path, mode="overwrite")
    return read_table(df.sparkSession, path, df.schema)


def bucket_count(df: DataFrame) -> int:
    """Choose a bucket count from the estimated size of a stored table.

    The count evenly divides the number of shuffle partitions, so each partition writes one file.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(df) // _BUCKET_BYTES
    )
    return next(
        (
            count
            for count in range(target_buckets, shuffle_partitions)
            if shuffle_partitions % count == 0
        ),
        shuffle_partitions,
    )


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Like ``write_table``, but bucket by ``key`` so that the result joins on it without a shuffle.

    Other readers see the files as a plain Parquet table.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid4().hex}"
    location = qualify_path(spark, path)
    if escape_glob(location) != location:
        # The catalog would interpret this location as a glob pattern.
        return write_table(df, path)
    writer = df.write.bucketBy(num_buckets, key).sortBy(key)
    try:
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=location, **COMPRESSION_OPTIONS
        )
        bucketed_df = spark.table(table_name)
        # Empty input writes no bucket files, so other readers could not infer the schema.
        return (
            bucketed_df
            if bucketed_df.inputFiles()
            else write_table(empty_table(spark, df.schema), path)
        )
    finally:
        # The table is external, so this drops the catalog entry and keeps the data files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame to shared storage so that it survives executor loss.

    This truncates the lineage and gives the planner an accurate size for choosing join strategies.
    """
    return write_table(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )
