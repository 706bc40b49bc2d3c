"""Document quality filtering with interpretable rules over text statistics.

Two base rules always apply: too few words, and too much repetition. Further rules are learned from
labels as a decision list. Statistics and rules are native Spark expressions, so a corpus is
evaluated in a single scan with no shuffle or Python UDFs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from paystrata.llm import decision_list
from paystrata.llm.decision_list import Rule
from paystrata.llm.documents import WORD_PATTERN, let, text_or_empty
from paystrata.llm.labelled import (
    MAX_TRAINING_ROWS,
    collect_examples,
    sample_labelled_documents,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Character classes to count, keyed by output column.
_CHARACTER_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": "[A-Z]",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}
# Ratio features available to learned rules, as (numerator, denominator) column pairs.
FEATURES = {
    "mean_word_chars": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules that detect documents with ``quality`` 0 among those passing the base rules.

    The rules are fitted on the statistics of at most ``max_rows`` labelled documents. Returns no
    rules if either class is missing.
    """
    sample = _with_statistics(
        sample_labelled_documents(docs, labels, max_rows), "doc_id", "label"
    )
    passing_docs = sample.filter(isnull(_base_rejection_reason()))
    examples = passing_docs.select(
        "doc_id", "label", array(*_build_features()).alias("features")
    )
    return decision_list.fit_decision_list(list(FEATURES), collect_examples(examples))


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, ``kept`` and rejection ``reason``.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once in the text.

    Null or empty text has all-zero statistics and is rejected for too few words. Rows are evaluated
    independently and other columns are ignored. Empty input returns no rows.
    """
    evaluated = _with_statistics(docs, "doc_id").withColumn(
        "reason", _rejection_reason(rules)
    )
    return evaluated.withColumns(
        {"base_failed": isnotnull(_base_rejection_reason()), "kept": isnull("reason")}
    )


def remove_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, preserving all input columns."""
    doc_stats = _with_statistics(docs, struct("*").alias("doc"))
    return doc_stats.filter(isnull(_rejection_reason(rules))).select("doc.*")


def _base_rejection_reason() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return when(col("n_words") < MIN_WORDS, "too few words").when(
        is_repetitive, "repetitive"
    )


def _rejection_reason(rules: Sequence[Rule]) -> Column:
    return coalesce(
        _base_rejection_reason(),
        decision_list.first_matching_rule(rules, struct(*_build_features())),
    )


def _build_features() -> list[Column]:
    return [
        (col(numerator) / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in FEATURES.items()
    ]


def _with_statistics(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with the text statistics.

    The ``inline`` generator prevents filter pushdown from computing the statistics twice.
    """
    text = text_or_empty()

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    stats = let(
        all_words, lambda words: let(all_lines, lambda lines: build_stats(words, lines))
    )
    return docs.select(*columns, inline(array(stats)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to find duplicates."""

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", *(words[start + i] for i in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            left = get(sorted_ngrams, i - 1)
            right = get(sorted_ngrams, i + 1)
            return (ngram["window"] == left["window"]) | (
                ngram["window"] == right["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    def compute_coverage(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda w, i: struct(w.alias("window"), i.alias("start"))
        )
        count = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), count).otherwise(0)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), build_ngram)
    return when(size(words) > REPEAT_WINDOW, let(ngrams, compute_coverage)).otherwise(0)
