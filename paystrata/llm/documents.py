"""Helpers for keying documents and joining per-document results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

from paystrata.operators.joins import join_parent
from paystrata.sources.parquet import read_table

KEY = ("doc_id", "text_key")
KEY_SCHEMA = "doc_id long, text_key long"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a corpus directory: documents, labels, benchmark or conversations."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def word_count(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(pattern)).cast("long")


def key_columns() -> list[Column]:
    """Return the id and text hash, which distinguish documents even with duplicate or null ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return select_keyed_texts(docs).drop("text_key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and a non-null ``text``."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which must have at most one row per key.

    The input columns are nested in the ``doc`` struct to avoid name collisions with result columns.
    """
    return join_parent(
        docs.select(struct("*").alias("doc"), *key_columns()), results, KEY, how
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark's subexpression elimination does not apply inside lambdas, so the value would otherwise
    be recomputed for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]
