"""Union, pivot and unpivot helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    format_string,
    lit,
    min_by,
    when,
)

MAX_PIVOT_LABELS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each source's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def to_long(
    df: DataFrame, exprs: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot to one row per input row and named expression. The expressions must share a type."""
    projected = df.select(*(expr.alias(name) for name, expr in exprs.items()))
    return projected.unpivot([], list(exprs), label_col, value_col)


def pivot_first(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    labels: Sequence[str] | None = None,
    order: str | None = None,
) -> DataFrame:
    """Pivot long to wide, taking each cell's first value by ``order``, or its minimum by default.

    Input rows with a null index, label or value are dropped, so an index with only such rows is
    omitted. If ``labels`` is not given, there is one column per distinct label, in sorted order.
    """
    non_null = df.dropna(subset=[index_col, pivot_col, value_col])
    if labels is None:
        labels = _distinct_labels(non_null, pivot_col)
    return (
        non_null.filter(col(pivot_col).isin(*labels))
        .groupBy(index_col)
        .pivot(pivot_col, list(labels))
        .agg(min_by(value_col, order or value_col))
    )


def pivot_strict(
    df: DataFrame, index_col: str, pivot_col: str, value_col: str, labels: Sequence[str]
) -> DataFrame:
    """Pivot long to wide with one column per label. Duplicate (index, label) pairs fail the job."""
    error_message = format_string(
        "The cell (%s, %s) is given more than once", index_col, pivot_col
    )
    return (
        df.groupBy(index_col, pivot_col)
        .agg(F.max(value_col).alias(value_col), count("*").alias("_given"))
        .filter(assert_true(col("_given") == 1, error_message).isNull())
        .groupBy(index_col)
        .agg(
            *(
                F.max(when(col(pivot_col) == label, col(value_col))).alias(label)
                for label in labels
            )
        )
    )


def _distinct_labels(df: DataFrame, pivot_col: str) -> list[str]:
    distinct_rows = df.select(pivot_col).distinct().take(MAX_PIVOT_LABELS + 1)
    if len(distinct_rows) > MAX_PIVOT_LABELS:
        raise ValueError(
            f"{pivot_col} has over {MAX_PIVOT_LABELS} labels; name the wanted ones"
        )
    return sorted(row[pivot_col] for row in distinct_rows)
