"""Document quality scoring with an additive model over text features."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paystrata.llm import additive_model
from paystrata.llm.additive_model import AdditiveModel
from paystrata.llm.documents import texts
from paystrata.llm.labelled import (
    MAX_TRAINING_ROWS,
    collect_examples,
    sample_labelled_documents,
)
from paystrata.llm.shards import WHITE_SPACE, Columns, Words, map_shards, to_byte_buffer
from paystrata.llm.vectors import expand_indices, find_run_starts, window_hashes

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": WHITE_SPACE,
    "pause_share": b".,;:",
    "outcry_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "repeated_line_share",
    "top_line_share",
)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` on at most ``max_rows`` labelled documents.

    If either class is missing, the model predicts the smoothed positive rate for every text.
    """
    sample = sample_labelled_documents(docs, labels, max_rows)
    schema = "doc_id long, label int, features array<double>"
    examples = collect_examples(map_shards(sample, _extract_examples, schema))
    features = np.array([features for features, _ in examples]).reshape(
        -1, len(FEATURES)
    )
    return additive_model.fit(features, np.array([label for _, label in examples]))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that the text is high quality.

    Null text is scored as empty text, whose features are all zero. Each row is scored independently
    from its text alone; other columns are ignored. Empty input returns no rows.
    """
    return map_shards(
        texts(docs), partial(_score_shard, model), "doc_id long, score double"
    )


def measure(text_array: pa.Array) -> np.ndarray:
    """Compute the feature matrix, with one row per text and columns in ``FEATURES`` order."""
    data, offsets = to_byte_buffer(text_array)
    words = Words.split(text_array)
    lines = Words.split(text_array, b"\n")
    word_lengths, (row_indices, _) = np.diff(words.edges), expand_indices(words.counts)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, values, len(text_array)) / np.maximum(
            words.counts, 1
        )

    byte_ranges = zip(offsets[:-1], offsets[1:])
    byte_counts = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in byte_ranges]
    )
    byte_ratios = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    return np.column_stack(
        [
            *(
                byte_ratios[:, list(byte_class)].sum(axis=1)
                for byte_class in _BYTE_CLASSES.values()
            ),
            np.log1p(words.counts),
            mean_per_word(word_lengths),
            mean_per_word(word_lengths <= 3),
            mean_per_word(word_lengths >= 15),
            words.counts / np.maximum(lines.counts, 1),
            *_compute_repetition_ratios(words, widths=(1, 3)),
            *_compute_repetition_ratios(lines, widths=(1,)),
        ]
    )


def _compute_repetition_ratios(
    words: Words, widths: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield two arrays of per-text ratios for each n-gram width.

    The first is the fraction of n-grams that duplicate an earlier one. The second counts only
    duplicates of the most frequent n-gram.
    """
    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.uint64)
    for width in widths:
        ngram_hashes = window_hashes(word_ids, width)
        ratios = np.zeros((2, len(words.counts)))
        for row, (start, count) in enumerate(
            zip(words.offsets, words.counts - width + 1)
        ):
            if count > 1:
                run_starts = find_run_starts(
                    np.sort(ngram_hashes[start : start + count])
                )
                max_frequency = np.diff(run_starts, append=count).max()
                ratios[:, row] = (
                    1 - len(run_starts) / count,
                    (max_frequency - 1) / count,
                )
        yield from ratios


def _extract_examples(shard: pa.RecordBatch) -> Iterator[Columns]:
    yield [shard["doc_id"], shard["label"], list(measure(shard["text"]))]


def _score_shard(model: AdditiveModel, shard: pa.RecordBatch) -> Iterator[Columns]:
    yield [shard["doc_id"], model.probabilities(measure(shard["text"]))]
