"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from paystrata.llm import queries
from paystrata.llm.anchor_join import build_syndrome_table, link_similar_fingerprints
from paystrata.llm.simhash import deduplicate_groups, find_near_duplicate_groups
from tests.comparing import assert_same_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpora import edge_case_documents, add_extra_columns


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def collect_fingerprint_links(table, fingerprints, distance, **options):
    df = table("fingerprint long", [(value,) for value in fingerprints])
    return rows_of(link_similar_fingerprints(df, distance, **options))


def test_each_syndrome_has_exactly_one_error_pattern():
    assert [len(patterns) for patterns in build_syndrome_table(1)] == [1] * 32


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_linked_components_match_brute_force(table, distance):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(300):
        base, flipped_bits = rng.getrandbits(64), rng.sample(
            range(64), rng.randint(1, 6)
        )
        fingerprints |= {
            to_signed_int64(base),
            to_signed_int64(base ^ sum(2**bit for bit in flipped_bits)),
        }
    expected = brute_force.connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, distance)
    )
    assert (
        brute_force.connected_components(
            fingerprints, collect_fingerprint_links(table, fingerprints, distance)
        )
        == expected
    )


def test_tiling_a_skewed_anchor_preserves_components(table, distributed):
    rng = random.Random(5)
    fingerprints = {to_signed_int64(rng.getrandbits(26) << 38) for _ in range(500)}
    expected = brute_force.connected_components(
        fingerprints, brute_force.close_pairs(fingerprints, 4)
    )
    assert len(set(expected.values())) < len(fingerprints)
    assert (
        brute_force.connected_components(
            fingerprints,
            collect_fingerprint_links(table, fingerprints, 4, tile_rows=150),
        )
        == expected
    )


def test_link_count_is_linear_for_a_dense_group(table):
    fingerprints = {to_signed_int64(2**a + 2**b) for a, b in combinations(range(64), 2)}
    links = collect_fingerprint_links(table, fingerprints, 4)
    assert len(set(brute_force.connected_components(fingerprints, links).values())) == 1
    assert len(links) <= 8 * len(fingerprints)


def test_groups_and_deduplicates_edge_case_documents(awkward_docs, distributed):
    groups = find_near_duplicate_groups(awkward_docs)
    expected = list(brute_force.near_duplicates(edge_case_documents()))
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    ]
    assert_same_rows(actual, expected)
    assert (2**40, 17) in [
        (doc_id, component_id) for doc_id, _, component_id in expected
    ]

    deduped_df = deduplicate_groups(awkward_docs, groups)
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    deduped_rows = rows_of(deduped_df)
    assert plan.count("Exchange hashpartitioning") == 2
    assert set(deduped_rows) <= set(add_extra_columns(edge_case_documents()))
    component_ids = (
        groups.select("component", "component_id").distinct().drop("component")
    )
    assert_same_rows([row[:1] for row in deduped_rows], component_ids)


def test_simhash_query_matches_brute_force(spark, medium_dir, stored_rows):
    groups = brute_force.near_duplicates(
        stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in groups
    ]
    assert_same_rows(queries.simhash_near_dedup(spark, medium_dir), expected)


@pytest.mark.usefixtures("distributed")
def test_large_group_does_not_skew_partitions(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    groups = (
        find_near_duplicate_groups(docs)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sum(row.component_id == 0 for row in groups) == 1_000
    assert max(Counter(row.task for row in groups).values()) < 2 * len(groups) / 8
