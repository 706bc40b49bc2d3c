"""Tests for the quality rules and classifier: statistics, training and held-out accuracy."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from paystrata.llm import (
    additive_model,
    decision_list,
    quality_classifier,
    quality_rules,
    queries,
)
from paystrata.llm.decision_list import Condition
from paystrata.llm.labelled import sample_labelled_documents, get_training_labels
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    add_extra_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def corpus(large_dir, tmp_path_factory):
    """Rewrite the large dataset's documents and labels in small row groups for parallel reads."""
    data_dir = tmp_path_factory.mktemp("labelled")
    for name in ("documents.parquet", "labels.parquet"):
        arrow_table = pq.read_table(f"{large_dir}/{name}")
        pq.write_table(
            arrow_table, data_dir / name, row_group_size=500, compression="none"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def test_labels(large_dir, stored_rows):
    labels = stored_rows(large_dir, "labels", "doc_id", "quality")
    return {doc_id: quality for doc_id, quality in labels if held_out(doc_id)}


def assert_beats_keep_all_baseline(predictions, labels):
    num_errors = sum(
        predictions[doc_id] != quality for doc_id, quality in labels.items()
    )
    predictions_on_positives = [
        predictions[doc_id] for doc_id, quality in labels.items() if quality
    ]
    assert num_errors < 0.5 * (len(labels) - len(predictions_on_positives))
    assert np.mean(predictions_on_positives) > 0.98


def test_training_set_excludes_conflicting_and_held_out_labels(table):
    docs = table(DOCS_SCHEMA, [(i, "text") for i in [*range(40), None]])
    edge_cases = [(None, 1), (1, 0), (2, None), (2, 1), (99, 1)]
    labels = get_training_labels(
        table(LABELS_SCHEMA, [*((i, 1) for i in range(40)), *edge_cases])
    )
    expected = [(i,) for i in range(40) if not held_out(i) and i != 1]
    assert_same_rows(
        sample_labelled_documents(docs, labels, 100).select("doc_id"), expected
    )
    assert sample_labelled_documents(docs, labels, 7).count() == 7


def test_statistics_match_brute_force_on_edge_case_documents(awkward_docs):
    expected = [
        (doc_id, *brute_force.statistics(text))
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(
        quality_rules.evaluate_rules(awkward_docs, []).select(
            "doc_id", *STATISTIC_COLUMNS
        ),
        expected,
    )
    valid_rows = [
        row
        for row, stats in zip(add_extra_columns(edge_case_documents()), expected)
        if not stats[-1]
    ]
    assert_same_rows(quality_rules.remove_rejected(awkward_docs, []), valid_rows)


def test_rejection_reason_is_first_matching_rule(table):
    mostly_caps = Condition("capital_share", True, 0.5)
    long_lines = Condition("words_per_line", True, 15.0)
    texts = [
        "SHORT",
        generate_text(1, 20).upper(),
        generate_text(1, 12).upper(),
        generate_text(1, 20),
    ]
    result = quality_rules.evaluate_rules(
        table(DOCS_SCHEMA, list(enumerate(texts))),
        [(mostly_caps, long_lines), (mostly_caps,)],
    )
    assert rows_of(result.orderBy("doc_id").select("kept", "reason")) == [
        (False, "too few words"),
        (False, "capital_share > 0.5 and words_per_line > 15"),
        (False, "capital_share > 0.5"),
        (True, None),
    ]


def test_recovers_ground_truth_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    x, y, z = features = rng.random((3, 6000))
    is_low_quality = (x > 0.9) | ((y < 0.3) & (z > 0.6))
    labels = ~is_low_quality ^ (rng.random(6000) < 0.05)
    rules = decision_list.fit_decision_list(
        "xyz", list(zip(features.T[:4000], labels[:4000]))
    )
    values = {"x": x, "y": y, "z": z}
    rejected = np.any(
        [np.all([c.holds(values) for c in rule], axis=0) for rule in rules], axis=0
    )
    assert len(rules) <= 4 and np.mean((rejected == is_low_quality)[4000:]) > 0.99


def test_learns_no_rules_from_noise_or_empty_input():
    rng = np.random.default_rng(2)
    noise = list(zip(rng.random((3000, 3)), rng.random(3000) > 0.1))
    assert (
        decision_list.fit_decision_list("xyz", noise)
        == decision_list.fit_decision_list("xyz", [])
        == []
    )


def test_rules_on_held_out_labels(spark, corpus, stored_rows, test_labels):
    actual = queries.quality_verdicts(spark, corpus).collect()
    assert_beats_keep_all_baseline(
        {row.doc_id: row.kept for row in actual}, test_labels
    )
    texts = dict(stored_rows(corpus, "documents", "doc_id", "text"))
    assert all(
        row[1:7] == brute_force.statistics(texts[row.doc_id]) for row in actual[::5]
    )


def test_additive_model_learns_pairwise_interaction():
    features = np.random.default_rng(3).random((4000, 5))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    model = additive_model.fit(features[:3000], labels[:3000].astype(int))
    assert max(model.tables, key=lambda term: np.ptp(model.tables[term])) == (1, 3)
    assert np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:]) > 0.95


@pytest.mark.parametrize(
    "labels", [[], [(8, 1), (9, 1)], [(5, 0), (9, 1), (11, 1), (12, 0)]]
)
def test_scores_edge_case_documents_with_few_or_no_labels(table, awkward_docs, labels):
    model = quality_classifier.train(awkward_docs, table(LABELS_SCHEMA, labels))
    scores = rows_of(quality_classifier.score(awkward_docs, model))
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in edge_case_documents()]
    )
    assert all(0 < score < 1 for _, score in scores)
    assert dict(scores)[5] == dict(scores)[6]


def test_classifier_on_held_out_labels(spark, corpus, test_labels):
    actual = queries.quality_scores(spark, corpus).collect()
    assert all(row.held_out == held_out(row.doc_id) for row in actual)
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    assert_beats_keep_all_baseline(
        {row.doc_id: row.predicted for row in actual}, test_labels
    )
