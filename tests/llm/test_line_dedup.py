"""Tests for full-table and incremental line deduplication."""

import pytest

from paystrata.llm.line_dedup import LineIndex, dedup_batch, dedup_lines, hash_lines
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, edge_case_documents, add_extra_columns
from tests.plans import executed_plans


def flatten_result(result):
    return result.select("doc.doc_id", "n_lines", "n_dropped", "kept_text")


def test_lowest_doc_id_keeps_all_occurrences_of_duplicate_line(table):
    rows = [
        (2, " Subscribe NOW\t\nnine long\nÉTÉ À PARIS\nsubscribe now"),
        (1, "subscribe now\nnine long\nété à paris\nsubscribe now"),
    ]
    expected = [(1, 4, 0, rows[1][1]), (2, 4, 2, "nine long\nÉTÉ À PARIS")]
    assert_same_rows(
        flatten_result(dedup_lines(table(DOCS_SCHEMA, rows), batches=1)), expected
    )


def test_deduplicates_edge_case_documents_across_two_index_levels(
    awkward_docs, distributed
):
    result = dedup_lines(awkward_docs, batches=6)
    assert_same_rows(
        flatten_result(result), brute_force.repeated_lines(edge_case_documents())
    )
    assert_same_rows(result.select("doc.*"), add_extra_columns(edge_case_documents()))


def test_runs_per_level_match_batch_count_digits_in_base_fanout(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=2, fanout=3)
    assert index.runs_before(0) == []
    assert index.runs_before(14) == [(0, 12), (0, 13), (1, 3), (2, 0)]


def test_persistent_index_supports_reopen_compaction_and_replay(spark, table, tmp_path):
    index_dir = tmp_path / "someone's lines"

    def add_batch(batch, doc_id, text):
        index = LineIndex(spark, str(index_dir), buckets=2)
        return rows_of(
            flatten_result(
                dedup_batch(table(DOCS_SCHEMA, [(doc_id, text)]), index, batch)
            )
        )

    assert add_batch(0, 9, "the first line") == [(9, 1, 0, "the first line")]
    assert add_batch(1, 8, "the second line\nthe first line") == [
        (8, 2, 1, "the second line")
    ]
    assert add_batch(2, 7, "the second line\nthe third line") == [
        (7, 2, 1, "the third line")
    ]
    assert add_batch(1, 8, "the second line\nthe first line") == [
        (8, 2, 1, "the second line")
    ]
    assert spark.read.parquet(str(index_dir / "level-1" / "run-0")).count() == 2
    with pytest.raises(ValueError, match="has not been added"):
        add_batch(5, 1, "too early")
    with pytest.raises(ValueError, match="2 buckets"):
        LineIndex(spark, str(index_dir), buckets=3)


def test_merges_existing_runs_without_shuffle_or_sort(spark, table, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=3)
    index.add(0, hash_lines(table(DOCS_SCHEMA, [(1, "the first line")]), 10))
    with executed_plans(spark) as plans:
        index.add(1, hash_lines(table(DOCS_SCHEMA, [(2, "the second line")]), 10))
    join_plan = next(plan for plan in plans if "SortMergeJoin" in plan)
    runs_plan = join_plan.rpartition("LocalTableScan")[2]
    assert (
        "Scan parquet" in runs_plan
        and "Exchange" not in runs_plan
        and "Sort " not in runs_plan
    )
