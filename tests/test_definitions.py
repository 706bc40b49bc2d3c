"""Test every query against its SQL definition on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paystrata.definitions import discover_queries, load_sql_definition
from paystrata.tuning import HOT_KEY_ROWS, LARGE_TABLE_BYTES
from tests.comparing import assert_matches_sql
from tests.plans import executed_plans

QUERIES = discover_queries()
# Queries without a SQL definition are tested elsewhere; here they only need to handle empty tables.
CASES = [
    (name, dataset)
    for name, query in QUERIES.items()
    for dataset in ("small_dir", "awkward_dir", "empty_dir")
    if load_sql_definition(query) or dataset == "empty_dir"
]
UNSCALABLE_STEPS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
)


def check(spark, name, folder):
    with executed_plans(spark) as plans:
        result = QUERIES[name](spark, folder)
        statement = load_sql_definition(QUERIES[name])
        if statement:
            assert_matches_sql(result, folder, statement)
        else:
            result.collect()
    assert not [plan for plan in plans for step in UNSCALABLE_STEPS if step in plan]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future per selected case, run concurrently since one case can't saturate the machine.

    On edge-case data, streaming, upsert and merge queries use salted joins, as on large tables.
    """
    salted_session = spark.newSession()
    salted_session.conf.set(LARGE_TABLE_BYTES, "1")
    salted_session.conf.set(HOT_KEY_ROWS, "5")

    def get_session(name, dataset):
        is_incremental = name.startswith("stream_") or name.endswith(
            ("_upsert", "_merge_delivery")
        )
        return salted_session if is_incremental and dataset == "awkward_dir" else spark

    tests = request.session.items
    selected_cases = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            check,
            get_session(**case),
            case["name"],
            request.getfixturevalue(case["dataset"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "dataset"), CASES)
def test_query_matches_sql_definition(outcomes, name, dataset):
    outcomes[name, dataset].result()
