"""Ready-to-run reports that each apply one operator to a table and return one row per document.

Rewritten texts are reported as SHA-256 digests so that runs can be compared cheaply. Call the
operator directly to get the full texts.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, format_string, sha2, size, sort_array

from paystrata.llm import decontamination, mixing, quality_classifier, quality_rules
from paystrata.llm.documents import read_corpus_table
from paystrata.llm.labelled import is_held_out, get_training_labels
from paystrata.llm.line_dedup import dedup_lines
from paystrata.llm.simhash import find_near_duplicate_groups
from paystrata.llm.substring_dedup import remove_repeated_passages
from paystrata.llm.suffix_dedup import remove_later_copies
from paystrata.llm.token_counts import count_tokens

TOKENIZER_FILE = "piece_bpe_32k.model"
# Minimum score for a positive prediction. Dropping good text costs more than keeping poor text.
GOOD_SCORE = 0.3


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count unigram tokens per document. The default model is loaded from ``TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model_path)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, using matches of at least ten consecutive words."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = decontamination.find_matches(docs, benchmark, width=10)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.summarize_contamination(docs, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    sizes = mixing.measure(read_corpus_table(spark, data_dir, "documents"))
    return mixing.allocate_copies(sizes, mixing.standard_plan(sizes))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = get_training_labels(read_corpus_table(spark, data_dir, "labels"))
    return quality_classifier.score(
        docs, quality_classifier.train(docs, labels)
    ).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing later occurrences of repeated 100-byte substrings."""
    result = remove_later_copies(
        read_corpus_table(spark, data_dir, "documents"), width=100
    )
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, shingle_words=4, max_distance=4).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of repeated 35-word passages."""
    result = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), width=35
    )
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing lines that appear in an earlier document."""
    result = dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return result.select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, quality filter result and rejection reason, if any."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = get_training_labels(read_corpus_table(spark, data_dir, "labels"))
    return quality_rules.evaluate_rules(
        docs, quality_rules.learn_rules(docs, labels)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    )
