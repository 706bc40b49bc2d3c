"""Five-stage pipeline that builds a training mix from raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with
the ``documents``, ``labels`` and ``benchmark`` tables. Its output is written as Parquet to the
cluster's shared folder and read back as the next stage's input.

Every stage returns empty output for empty input, passes extra columns through unchanged regardless
of their names, and processes text without truncation. Null ids sort last. Other edge cases are
documented on each stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from paystrata.llm import decontamination, line_dedup, mixing, quality_rules, simhash
from paystrata.llm.documents import read_corpus_table
from paystrata.llm.labelled import get_training_labels
from paystrata.llm.staging import store
from paystrata.session import build_session


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rules and the rules learned from the labels.

    Null and empty texts fail the minimum word count. Duplicate rows are all kept or all dropped.
    """
    labels = get_training_labels(read_corpus_table(spark, sf_dir, "labels"))
    return quality_rules.remove_rejected(docs, quality_rules.learn_rules(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each only in the first document containing it.

    All rows are preserved, and ``n_chars`` is updated to match. Rows with the same id count as one
    document. Texts with no lines removed, including null texts, are unchanged.
    """
    deduped_doc = col("doc").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        deduped_doc = deduped_doc.withField("n_chars", n_chars)
    doc = when(col("n_dropped") > 0, deduped_doc).otherwise(col("doc"))
    return line_dedup.dedup_lines(docs, min_chars=10).select(inline(array(doc)))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group linked by a SimHash Hamming distance of at most 4.

    Null and empty texts form one group. If rows tie on id, exactly one is kept.
    """
    groups = simhash.find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return simhash.deduplicate_groups(docs, groups)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    matches = decontamination.find_matches(docs, benchmark, width=10)
    return decontamination.remove_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mix plan, returning one row per sampled copy with its ``epoch``.

    Null is treated as a separate source. Null and empty texts have size 0 and are sampled normally.
    Duplicate rows are sampled equally often, and any existing ``epoch`` column is overwritten.
    """
    return mixing.apply_mix_plan(docs, mixing.standard_plan(mixing.measure(docs)))


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the training mix of a corpus folder to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
