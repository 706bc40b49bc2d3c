"""Tests for source mixing: target sizes, sampling tolerance and nested samples across budgets."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from paystrata.llm import mixing, queries
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import edge_case_documents, add_extra_columns

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    """Rows skewed toward one source, plus tiny, null and zero-word sources."""
    sources = ["hot"] * 14 + ["Zed", "Zed", "ärger", None, None, "b"]
    skewed_rows = [(i, "w " * (i % 9), sources[i % 20]) for i in range(20_000)]
    return [*skewed_rows, (-1, None, "silent"), (-2, "a b c", "tiny")]


def assert_standard_mix(actual, rows):
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    sorted_sources = sorted(sizes, key=brute_force.id_order)
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = brute_force.targets(sizes, weights, 1.5 * sizes.total(), 2)
    assert len(actual) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in actual if source_by_id[row.doc_id] == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert list({row.target for row in source_rows}) == [pytest.approx(target)]
        max_doc_size = max(row["size"] for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= (max_doc_size + 1) / 2
        )
        assert all(
            row.taken in (0, row["size"], 2 * row["size"]) for row in source_rows
        )


def test_each_source_is_within_half_a_document_of_target(
    table, rows, distributed, all_tables_large
):
    sizes = mixing.measure(table(SOURCE_DOCS_SCHEMA, rows))
    assert_standard_mix(
        mixing.allocate_copies(sizes, mixing.standard_plan(sizes)).collect(), rows
    )


def test_mix_report(spark, small_dir, stored_rows):
    rows = stored_rows(small_dir, "documents", "doc_id", "text", "source")
    assert_standard_mix(queries.source_mix(spark, small_dir).collect(), rows)


def test_larger_budget_samples_superset_regardless_of_partitioning(table, rows):
    def sample_docs(budget, num_partitions):
        docs = table(SOURCE_DOCS_SCHEMA, rows).repartition(num_partitions)
        weights = mixing.named_weights({"hot": 1, "b": 3})
        plan = mixing.plan_mix(mixing.measure(docs, size=lit(1)), weights, budget)
        return {
            (row.doc_id, row.source)
            for row in mixing.apply_mix_plan(docs, plan).collect()
        }

    small_sample = sample_docs(400, 2)
    large_sample = sample_docs(3000, 5)
    assert Counter(source for _, source in small_sample) == {"hot": 100, "b": 300}
    assert Counter(source for _, source in large_sample) == {"hot": 2000, "b": 1000}
    assert small_sample < large_sample


def test_preserves_columns_of_edge_case_documents_in_every_epoch(awkward_docs):
    sizes = mixing.measure(awkward_docs, size=lit(1))
    plan = mixing.plan_mix(sizes, lit(1), mixing.share_of_corpus(9), max_epochs=2)
    expected = [
        (*row, epoch)
        for row in add_extra_columns(edge_case_documents())
        for epoch in (0, 1)
    ]
    assert_same_rows(
        mixing.apply_mix_plan(awkward_docs.withColumn("epoch", lit("old")), plan),
        expected,
    )
