"""Tests for substring and suffix-array deduplication against the brute-force reference."""

import os
import random
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from paystrata.llm import queries, suffix_dedup
from paystrata.llm.collection_bwt import sort_suffixes
from paystrata.llm.repeats import count_shard_duplicates
from paystrata.llm.substring_dedup import remove_repeated_passages
from paystrata.llm.suffix_dedup import remove_later_copies
from paystrata.llm.vectors import HASH_BASES, sizes_to_offsets, window_hashes
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, edge_case_documents, generate_text


def collect_tuples(result):
    return [
        (*row[:3], [tuple(span) for span in row.removed], row[4])
        for row in result.collect()
    ]


def test_window_hashes_match_polynomial_rolling_hash():
    values = [3, 2**64 - 1, 0, 17, 2**63, 5]
    expected = [
        sum(value * HASH_BASES[0] ** (2 - i) for i, value in enumerate(window)) % 2**64
        for window in brute_force.windows(values, 3)
    ]
    assert window_hashes(np.array(values, np.uint64), 3).tolist() == expected
    assert window_hashes(np.array(values[:2], np.uint64), 5).size == 0


def test_duplicate_hashes_get_distinct_salts_within_shard():
    salts, counts = count_shard_duplicates(np.array([7, 1, 7, 7, 2]))
    assert (salts.tolist(), counts.tolist()) == ([0, 0, 1, 2, 0], [3, 1, 3, 3, 1])


def test_removes_all_occurrences_of_repeated_passage(table):
    docs = table(
        DOCS_SCHEMA,
        [(1, "a b c d\te"), (2, "x a\nb c y"), (3, "p q r p q r s"), (4, "a b")],
    )
    assert sorted(
        collect_tuples(remove_repeated_passages(docs, width=3, passes=1))
    ) == [
        (1, 5, 3, [(0, 3)], "d e"),
        (2, 5, 3, [(1, 4)], "x y"),
        (3, 7, 6, [(0, 6)], "s"),
        (4, 2, 0, [], "a b"),
    ]


def test_substring_dedup_handles_edge_case_documents(awkward_docs, distributed):
    expected = brute_force.repeated_passages(edge_case_documents(), 35)
    assert_same_rows(collect_tuples(remove_repeated_passages(awkward_docs)), expected)


@pytest.mark.parametrize("block_entries", [1, 5, 1000])
def test_sorts_suffixes_regardless_of_block_size(tmp_path, block_entries):
    rng = random.Random(block_entries)
    cases = [[bytes(range(256)), b"\xfe\xff"]] if block_entries > 5 else []
    for _ in range(25):
        alphabet = b"ab\0\xff"[: rng.randint(1, 4)]
        cases.append(
            [bytes(rng.choices(alphabet, k=rng.randint(0, 10))) for _ in range(4)]
        )
    for strings in cases:
        offsets = sizes_to_offsets([len(string) for string in strings])
        data = np.frombuffer(b"".join(strings), np.uint8)
        actual = sort_suffixes(data, offsets, tmp_path.as_uri(), block_entries)
        suffixes = sorted(
            (s[i:], -len(s), offset + i)
            for s, offset in zip(strings, offsets)
            for i in range(len(s))
        )
        texts = [suffix for suffix, *_ in suffixes]
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *texts], texts)
        ]
        assert actual.starts.tolist() == [start for *_, start in suffixes]
        assert actual.common.tolist() == expected_lcp
    assert not list(tmp_path.iterdir())


def test_suffix_dedup_keeps_first_occurrence_and_respects_document_boundaries(table):
    docs = table(
        DOCS_SCHEMA, [(2, "xabcdy"), (1, "abcd"), (3, "zzzzzz"), (4, "ab"), (5, "cd")]
    )
    assert sorted(collect_tuples(remove_later_copies(docs.coalesce(1), width=4))) == [
        (1, 4, 0, [], b"abcd"),
        (2, 6, 4, [(1, 5)], b"xy"),
        (3, 6, 5, [(1, 6)], b"z"),
        (4, 2, 0, [], b"ab"),
        (5, 2, 0, [], b"cd"),
    ]


@pytest.mark.parametrize(
    ("hashes_collide", "indexed"),
    [(False, b"bcdefbcdef"), (True, b"abcdefgxbcdefyuvcdwz")],
)
def test_sorts_only_candidate_spans(monkeypatch, tmp_path, hashes_collide, indexed):
    def sort_suffixes_spy(data, *args):
        sort_inputs.append(data.tobytes())
        return sort_suffixes(data, *args)

    sort_inputs = []
    monkeypatch.setattr(suffix_dedup, "sort_suffixes", sort_suffixes_spy)
    if hashes_collide:
        monkeypatch.setattr(
            suffix_dedup, "window_hashes", lambda *args: window_hashes(*args) * 0
        )
    chunks = [
        {
            "doc_id": doc_id,
            "text_key": 0,
            "start": 0,
            "anchor": 7,
            "twice": False,
            "text": text,
        }
        for doc_id, text in enumerate([b"abcdefg", b"xbcdefy", b"uvcdwz"])
    ]
    batches = suffix_dedup._find_first_occurrences(
        4, tmp_path.as_uri(), pa.RecordBatch.from_pylist(chunks)
    )
    first_spans = [
        span for ids, _, *bounds in batches for span in zip(ids.to_pylist(), *bounds)
    ]
    assert first_spans == [(0, 0, 4), (1, 0, 1), (1, 3, 4), (2, 0, 3)]
    assert sort_inputs == [indexed]


def test_suffix_dedup_handles_edge_case_documents(awkward_docs, distributed):
    expected = brute_force.later_copies(edge_case_documents(), 100)
    assert_same_rows(collect_tuples(remove_later_copies(awkward_docs)), expected)


def test_splits_skewed_anchors_without_losing_matches(table):
    rng = random.Random(3)
    phrase = generate_text(0, 3)
    noise = ["".join(rng.choices("ab", k=30)) for _ in range(120)]
    rows = [(i, noise[i] + phrase + noise[-i]) for i in range(60)]
    result = remove_later_copies(table(DOCS_SCHEMA, rows), width=24, shard_pieces=3)
    assert_same_rows(collect_tuples(result), brute_force.later_copies(rows, 24))


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (remove_repeated_passages, partial(brute_force.repeated_passages, width=35)),
        (remove_later_copies, partial(brute_force.later_copies, width=100)),
    ],
)
def test_recovers_from_lost_shuffle_output_with_many_duplicates(
    spark, table, operator, expected
):
    rows = [
        (i, f"{generate_text(i * (i % 3), 40)} {generate_text(i % 7, 40)}")
        for i in range(600)
    ]
    docs = table(DOCS_SCHEMA, rows).repartition(5)
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(lambda: collect_tuples(operator(docs)))
        for _ in range(3):
            wait([future], timeout=0.8)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(future.result(), expected(rows))


def test_suffix_array_report(spark, small_dir, stored_rows):
    rows = stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in brute_force.later_copies(rows, 100)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_later_copies])
def test_rejects_zero_width(no_docs, operator):
    with pytest.raises(ValueError, match="width"):
        operator(no_docs, width=0)
