"""Data profiling for raw columns and for CSV files that have not been landed yet."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from paystrata.functions.numbers import nan_to_null
from paystrata.operators.reshape import union_labelled
from paystrata.sources.csv_fields import (
    is_blank,
    narrowest_type,
    split_fields,
    type_tests,
)
from paystrata.sources.feeds import Feed, Layer

HOT_VALUE_MIN_SHARE = 0.0015
# A sketch of this size keeps the count error below 0.05% of the rows.
MAX_TRACKED_VALUES = 6_000
SKETCH_MERGE_GROUPS = 512

_FILE_KEY = ["feed", "file_name"]


def profile_columns(raw: Layer) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value count and max length."""
    profiles = {feed.name: _profile_feed(df, feed) for feed, df in raw.by_feed()}
    return union_labelled(profiles, "table_name")


def _profile_feed(df: DataFrame, feed: Feed) -> DataFrame:
    def build_cell(position: int, name: str, dtype: str) -> Column:
        text, number = (
            (col(name), None) if dtype == "string" else (None, nan_to_null(col(name)))
        )
        return struct(
            lit(position).alias("position"),
            lit(text).cast("string").alias("text"),
            lit(number).cast("double").alias("number"),
        )

    cells = array(
        *(build_cell(i, *column) for i, column in enumerate(feed.columns.items()))
    )
    has_value = isnotnull("text") | isnotnull("number")
    stats = (
        df.select(inline(cells))
        .groupBy("position", "text", "number")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            F.max(when(has_value, col("count"))).alias("top_count"),
            F.max(length("text")).alias("max_length"),
        )
    )
    exploded_names = df.sparkSession.tvf.posexplode(lit(list(feed.columns)))
    column_names = exploded_names.toDF("position", "column_name")
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    return (
        column_names.join(stats, "position", "left")
        .drop("position")
        .fillna(0, count_columns)
    )


def find_frequent_values(
    columns: Mapping[str, DataFrame], min_share: float = HOT_VALUE_MIN_SHARE
) -> DataFrame:
    """Find repeated values that make up roughly ``min_share`` or more of a column's non-null rows.

    Each input is a single-column DataFrame. Each task builds a fixed-size frequent-items sketch, so
    no input rows are shuffled. Sketches are merged in two stages so that no task receives them all.
    """
    values = union_labelled(
        {name: df.toDF("value") for name, df in columns.items()}, "source_column"
    ).filter(isnotnull("value"))
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(MAX_TRACKED_VALUES)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_VALUES)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(MAX_TRACKED_VALUES)
    )
    estimates = inline(top_k).alias("hot_value", "estimated_rows")
    return (
        values.withColumn(
            "merger", pmod(spark_partition_id(), lit(SKETCH_MERGE_GROUPS))
        )
        .groupBy("source_column", "merger")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("source_column")
        .agg(merged.alias("sketch"), F.sum("rows").alias("column_rows"))
        .select("source_column", estimates, "column_rows")
        .filter(
            col("estimated_rows") >= greatest(lit(2), col("column_rows") * min_share)
        )
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each archived file's schema, using the narrowest types that fit all of its records.

    Type matches are counted by field position over all lines, then the header's contribution is
    subtracted. Only aggregated counts are shuffled and joined, regardless of file size.
    """
    headers = lines.groupBy(_FILE_KEY).agg(
        min_by("line", "row_no").alias("line"),
        (count_if(~is_blank(col("line"))) - 1).alias("records"),
    )
    type_checks = type_tests(col("field"))
    type_counts = (
        _split_fields(lines)
        .groupBy(*_FILE_KEY, "position")
        .agg(*(count_if(check).alias(name) for name, check in type_checks.items()))
    )
    columns = (
        _split_fields(headers)
        .join(type_counts, [*_FILE_KEY, "position"])
        .withColumns(
            {name: col(name) - check.cast("int") for name, check in type_checks.items()}
        )
    )
    inferred_type = narrowest_type(col("records"), *map(col, type_checks))
    return columns.select(
        *_FILE_KEY,
        (col("position") + 1).alias("position"),
        col("field").alias("column_name"),
        inferred_type.alias("inferred_type"),
        "records",
        (col("records") - col("filled")).alias("null_count"),
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    fields = posexplode(split_fields(col("line"))).alias("position", "field")
    return lines.filter(~is_blank(col("line"))).select("*", fields)
