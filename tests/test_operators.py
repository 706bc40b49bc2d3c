import hashlib
import random
from datetime import datetime, timedelta
from itertools import accumulate
from math import nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from paystrata.operators import reshape, sampling
from paystrata.operators.components import find_components_by_key
from paystrata.operators.dedup import deduplicate_by_key
from paystrata.operators.joins import (
    flag_parent_exists,
    semi_join_parent,
    anti_join_parent,
)
from paystrata.operators.quantiles import exact_quantiles
from paystrata.operators.ranking import desc_order, rank_all, running_maximum, top_k
from paystrata.operators.timeline import fill_gaps, trailing_sums
from tests import brute_force
from tests.comparing import assert_same_rows, rows_of

pytestmark = pytest.mark.usefixtures("distributed")


def test_deduplicate_keeps_entire_first_row_and_groups_null_keys(table):
    df = table(
        "row_no bigint, id string, value string",
        [
            (9, "a", "later"),
            (2, "a", None),
            (5, None, "first null"),
            (7, None, "x"),
            (1, "A", "y"),
        ],
    )
    expected = [(2, "a", None), (5, None, "first null"), (1, "A", "y")]
    assert_same_rows(deduplicate_by_key(df.repartition(3), "id"), expected)


def test_parent_joins_are_null_safe_and_do_not_duplicate_rows(table):
    child = table("id string", [("a",), ("",), (None,), ("b",)])
    parent = table("id string", [("a",), ("a",), (None,), (None,)])
    assert_same_rows(semi_join_parent(child, parent, "id"), [("a",), (None,)])
    assert_same_rows(anti_join_parent(child, parent, "id"), [("",), ("b",)])
    expected_flags = [("a", True), ("", False), (None, True), ("b", False)]
    assert_same_rows(flag_parent_exists(child, parent, "id", "known"), expected_flags)


def test_top_k_breaks_ties_by_key_and_puts_nulls_last(table):
    df = table(
        "id string, score double", [("c", 2.0), (None, 2.0), ("a", None), ("b", 2.0)]
    )
    ranked = top_k(df, desc_order(col("score"), "id"), 3)
    assert rows_of(ranked) == [(1, "b", 2.0), (2, "c", 2.0), (3, None, 2.0)]


def test_rank_all_computes_positions_and_running_sums_across_partitions(table):
    rng = random.Random(3)
    rows = [(i, rng.choice([0, rng.randrange(50)])) for i in range(900)]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    sums = list(accumulate(score for _, score in sorted_rows))
    order = desc_order(col("score"), "id")
    ranked = rank_all(table("id int, score bigint", rows), order, {"sum": col("score")})
    assert_same_rows(
        ranked.select("id", "position", "row_count", "sum", "sum_total"),
        [(row[0], i + 1, 900, sums[i], sums[-1]) for i, row in enumerate(sorted_rows)],
    )


def test_exact_quantiles_match_numpy(table):
    rng = random.Random(4)
    groups = {
        "spread": [rng.gauss(0, 1e6) for _ in range(501)],
        "one band": [1000 + rng.random() / 1e3 for _ in range(200)],
        "ties": [float(rng.randrange(3)) for _ in range(100)],
        None: [7.0],
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None, nan]
    ]
    probabilities = {"lowest": 0.0, "median": 0.5, "tail": 0.99, "highest": 1.0}
    actual = exact_quantiles(
        table("key string, x double", [*rows, ("no values", None)]),
        ["key"],
        col("x"),
        probabilities,
    )
    assert_same_rows(
        actual,
        [
            (
                key,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
            for key, values in groups.items()
        ],
    )


def test_pivot_first_sorts_labels_and_drops_nulls(table):
    df = table(
        "row string, label string, x double, place int",
        [
            ("r", "web", 5.0, 1),
            ("r", "web", 1.0, 2),
            ("s", "api", 2.0, 3),
            ("t", None, 3.0, 4),
            (None, "api", 4.0, 5),
            ("u", "kiosk", None, 6),
        ],
    )
    pivoted = reshape.pivot_first(df, "row", "label", "x", order="place")
    assert pivoted.columns == ["row", "api", "web"]
    assert_same_rows(pivoted, [("r", None, 5.0), ("s", 2.0, None)])


def test_pivot_first_rejects_too_many_labels(spark):
    df = spark.range(reshape.MAX_PIVOT_LABELS + 1).selectExpr(
        "1 AS row", "id AS label", "id"
    )
    with pytest.raises(ValueError, match="labels"):
        reshape.pivot_first(df, "row", "label", "id")


def test_pivot_strict_rejects_duplicate_cells_even_if_column_is_pruned(table):
    df = table(
        "row string, label string, x double", [("r", "a", 1.0), ("r", "a", None)]
    )
    with pytest.raises(Exception, match=r"\(r, a\) is given more than once"):
        reshape.pivot_strict(df, "row", "label", "x", ["a"]).count()


@pytest.mark.parametrize(
    ("count", "deviations"),
    [(0, 8), (1, 8), (40, 0.01), (2_500, 0.01), (7_999, 8), (9_000, 8)],
)
def test_sample_selects_lowest_hashes_even_if_initial_search_misses(
    spark, monkeypatch, count, deviations
):
    monkeypatch.setattr(sampling, "SEARCH_DEVIATIONS", deviations)
    df = spark.range(8_000, numPartitions=3)
    ids_by_hash = sorted(
        range(8_000), key=lambda key: hashlib.md5(f"7:x:{key}".encode()).hexdigest()
    )
    sampled = df.filter(sampling.sample_count_condition(df, "id", count, 7, "x"))
    assert {row.id for row in sampled.collect()} == set(ids_by_hash[:count])


@pytest.mark.parametrize(("rows", "picked"), [(25, 2), (35, 4), (4, 0)])
def test_fractional_sample_size_rounds_half_to_even(spark, rows, picked):
    df = spark.range(rows)
    assert (
        df.filter(sampling.sample_fraction_condition(df, "id", 0.1, 1, "x")).count()
        == picked
    )


@pytest.mark.parametrize("count", [5, 50])
def test_exact_size_sample_requires_unique_keys(spark, count):
    with pytest.raises(ValueError, match="unique"):
        sampling.sample_count_condition(
            spark.range(99).selectExpr("1 AS id"), "id", count, 1, "x"
        )


@pytest.mark.parametrize("include_now", [True, False])
def test_trailing_sums_span_time_bucket_boundaries(table, include_now):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 23, 58)
    events = [(rng.choice("aab"), rng.randrange(400)) for _ in range(600)]
    rows = [(key, start + timedelta(seconds=second)) for key, second in events]
    df = table("key string, at timestamp_ntz", rows)

    def count_in_window(key, second):
        return sum(
            k == key and second - 10 <= s < second + include_now for k, s in events
        )

    assert_same_rows(
        trailing_sums(df, ["key"], "at", {"events": lit(1)}, 10, include_now),
        [
            (k, start + timedelta(seconds=s), count_in_window(k, s))
            for k, s in set(events)
        ],
    )


def test_gaps_are_filled_with_zeros(table):
    series = table(
        "key string, step int, x double", [("a", 1, 5.0), ("a", 3, 6.0), ("b", 3, 7.0)]
    )
    assert_same_rows(
        fill_gaps(series, ["key"], "step", ["x"], through=lit(4)),
        [("a", 1, 5), ("a", 2, 0), ("a", 3, 6), ("a", 4, 0), ("b", 3, 7), ("b", 4, 0)],
    )


def test_components_span_long_chains_and_large_hubs(table):
    rng = random.Random(6)
    nodes = rng.sample(range(10_000), 400)
    chain = [(nodes[i], f"link {i + offset}") for i in range(60) for offset in (0, 1)]
    hub = [(node, "hub") for node in nodes[59:200]]
    random_edges = [
        (rng.choice(nodes[200:]), f"key {rng.randrange(150)}") for _ in range(220)
    ]
    memberships = chain + hub + random_edges
    roots = brute_force.connected_components(memberships)
    assert_same_rows(
        find_components_by_key(
            table("node int, key string", memberships), "node", "key"
        ),
        [(node, root) for node, root in roots.items() if node != root],
    )


@pytest.mark.usefixtures("distributed")
def test_running_maximum_spans_partitions_of_a_hot_key(table):
    rng = random.Random(9)
    rows = [(rng.choice([None, *"ahhhhhz"]), i, rng.randrange(999)) for i in range(400)]
    expected = [
        (k, i, v, max(x for j, _, x in rows[: i + 1] if j == k)) for k, i, v in rows
    ]
    df = table("key string, at int, value int", rows)
    assert_same_rows(running_maximum(df, "key", ["at"], "value", "so_far"), expected)
