"""Select the labelled documents used to train a quality model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, crc32, lit

from paystrata.llm.documents import select_keyed_texts
from paystrata.llm.staging import store
from paystrata.operators.sampling import sample_count_condition

# Default limit on the number of labelled documents used to fit a model.
MAX_TRAINING_ROWS = 20_000


def is_held_out(doc_id: Column, num_folds: int = 5) -> Column:
    """Return whether a document is in the test fold. False for null ids, which cannot be labelled."""
    return coalesce(crc32(doc_id.cast("string")) % num_folds == 0, lit(False))


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return the labels outside the test fold."""
    return labels.filter(~is_held_out(col("doc_id")))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` ids, sampled by hash.

    The label is 1 or 0, taken from ``labels.quality``. Null labels, null ids and ids with
    conflicting labels are skipped. The sampled ids are broadcast to avoid shuffling the text.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    quality = col("quality").cast("int")
    consistent_labels = (
        labels.groupBy(doc_id)
        .agg(avg(quality).alias("label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = store(
        consistent_labels.join(docs.select(doc_id).distinct(), "doc_id"), "labels"
    )
    sampled_labels = matched_labels.filter(
        sample_count_condition(
            matched_labels, "doc_id", max_rows, seed=0, purpose="training"
        )
    )
    examples = select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
    return examples.select("doc_id", "text", col("label").cast("int"))


def collect_examples(examples: DataFrame) -> list[tuple[list[float], int]]:
    """Collect ``(features, label)`` pairs to the driver, deduplicated and sorted by id."""
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    return [(features, label) for _, label, features in sorted(deduplicated.collect())]
