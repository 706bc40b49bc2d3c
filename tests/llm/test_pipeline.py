"""Tests for the corpus pipeline on documents with injected defects. All text is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    WIDE_DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    add_extra_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus(table, tmp_path):
    def write_corpus(schema, documents, labels=(), items=()):
        tables = {
            "documents": table(schema, documents),
            "labels": table("doc_id long, quality int", labels),
            "benchmark": table("item_id long, text string", items),
        }
        for name, df in tables.items():
            df.coalesce(2).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_expected_defects_and_keeps_clean_documents(
    spark, corpus, tmp_path
):
    texts = {i: generate_text(i, 80) for i in range(40)}
    uppercase_texts = {100 + i: generate_text(100 + i, 80).upper() for i in range(15)}
    texts |= uppercase_texts | {
        200: "too short",
        201: f"{generate_text(201, 50)}\nall rights reserved",
        202: f"All rights reserved\n{generate_text(202, 50)}",
        203: generate_text(203, 3000),
        204: generate_text(203, 2999),
        205: f"{generate_text(205, 40)} {generate_text(900, 12)}",
    }
    documents = [(i, text, "xx", f"s{i % 2}", len(text)) for i, text in texts.items()]
    labels = [(i, int(i not in uppercase_texts)) for i in texts if i < 200]
    data_dir = corpus(
        DOCUMENTS_SCHEMA, documents, labels, [(1, generate_text(900, 30))]
    )

    docs, remaining_ids, removed_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        set(texts),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, data_dir)
        assert result.dtypes == docs.dtypes
        result.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        removed_by_stage = [*removed_by_stage, remaining_ids - set(rows_by_id)]
        remaining_ids = set(rows_by_id)

    assert removed_by_stage == [{*uppercase_texts, 200}, set(), {204}, {205}]
    assert {i: row.text for i, row in rows_by_id.items() if row.text != texts[i]} == {
        202: generate_text(202, 50)
    }
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())
    mixed = corpus_pipeline.mix_sources(spark, docs, data_dir).collect()
    assert {row.doc_id for row in mixed} <= remaining_ids and {
        row.epoch for row in mixed
    } == {0, 1}


@pytest.mark.parametrize(
    "rows", [[], add_extra_columns(edge_case_documents())], ids=["empty", "awkward"]
)
def test_pipeline_handles_empty_and_edge_case_tables(spark, corpus, rows):
    data_dir = corpus(WIDE_DOCS_SCHEMA, rows)
    mixed = corpus_pipeline.run(spark, data_dir)
    assert mixed.columns == [
        *spark.read.parquet(f"{data_dir}/documents.parquet").columns,
        "epoch",
    ]
    assert mixed.isEmpty() == (not rows)
