"""Tests for benchmark decontamination against the brute-force reference."""

import random

import numpy as np

from paystrata.llm.decontamination import (
    summarize_contamination,
    find_matches,
    remove_contaminated,
)
from paystrata.llm.suffix_arrays import SENTINEL, build_suffix_array
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCS_SCHEMA,
    edge_case_documents,
    generate_text,
    add_extra_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def report(docs, benchmark, **options):
    return summarize_contamination(docs, find_matches(docs, benchmark, **options)).drop(
        "longest_match"
    )


def test_suffix_array_is_sorted():
    rng = random.Random(1)
    for size in range(60):
        symbols = [*rng.choices([SENTINEL, 1, 1, 1, 2], k=size), SENTINEL]
        sort_keys = [
            (symbol, pos * (symbol == SENTINEL)) for pos, symbol in enumerate(symbols)
        ]
        expected = sorted(range(len(symbols)), key=lambda pos: sort_keys[pos:])
        assert build_suffix_array(np.array(symbols)).tolist() == expected


def test_matches_report_maximal_length_and_offsets(table):
    docs = table(
        DOCS_SCHEMA, [(1, "x B, c-d e! y a b c"), (2, "a b"), (3, "c d x e f")]
    )
    matches = find_matches(
        docs.coalesce(1), table(ITEMS_SCHEMA, [(7, "a b c d e f")]), width=3
    )
    assert_same_rows(matches.drop("text_key"), [(1, 7, 1, 1, 4), (1, 7, 6, 0, 3)])
    summary = summarize_contamination(docs, matches).orderBy("doc_id").first()
    assert (summary.n_words, summary.n_hit, tuple(summary.longest_match)) == (
        9,
        7,
        (4, 1, 7, 1),
    )


def test_handles_edge_case_documents_and_benchmark_items(table, awkward_docs):
    items = [
        (1, generate_text(1, 25).replace(" ", ", ")),
        (1, generate_text(1, 25).replace(" ", ", ")),
        (1, generate_text(9, 12)),
        (10, "ha " * 40),
        (2, "HA! ha"),
        (3, None),
        (4, "?!"),
        (None, "One"),
        (5, generate_text(2, 3000)),
    ]
    expected = list(brute_force.contamination(edge_case_documents(), items))
    matches = find_matches(awkward_docs, table(ITEMS_SCHEMA, items))
    assert_same_rows(
        summarize_contamination(awkward_docs, matches).drop("longest_match"), expected
    )
    clean_rows = [
        row
        for row, summary in zip(add_extra_columns(edge_case_documents()), expected)
        if not summary[-1]
    ]
    assert_same_rows(remove_contaminated(awkward_docs, matches), clean_rows)


def test_multi_block_benchmark_matches_brute_force(table):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(3, 25))) for _ in range(46)]
    rows = list(enumerate(texts[:40]))
    items = list(enumerate(texts[40:]))
    actual = report(
        table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, items), width=5, block_bytes=70
    )
    assert_same_rows(actual, brute_force.contamination(rows, items, width=5))


def test_benchmark_without_words_flags_no_documents(table):
    for items in ([], [(1, "...")]):
        actual = report(table(DOCS_SCHEMA, [(1, "a b")]), table(ITEMS_SCHEMA, items))
        assert_same_rows(actual, [(1, 2, 0, [], False)])
