from math import sqrt

import pytest

from paystrata.synthetic import generator
from paystrata.synthetic.defects import MISSING_TRANSACTION, MISSING_USER
from tests.comparing import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def feeds(spark):
    return generator.generate_feeds(spark)


def test_users(feeds):
    users = (
        feeds.users.toArrow().to_pandas().sort_values("row_no").drop(columns="row_no")
    )
    originals = users[:500]
    assert list(originals.user_id) == [f"U{i:05d}" for i in range(1, 501)]
    assert len(users) == 505 and users.duplicated().sum() == 5
    assert originals.email.isna().sum() == 10 and originals.email.dropna().is_unique
    assert users.created_at.between("2023-01-01", "2024-12-01").all()


def test_transactions(feeds):
    transactions = feeds.transactions.toArrow().to_pandas().drop(columns="row_no")
    deduped = transactions.drop_duplicates()
    assert (len(transactions), len(deduped), deduped.transaction_id.nunique()) == (
        5_008,
        5_000,
        5_000,
    )
    assert ((deduped.amount < 0).sum(), (deduped.user_id == MISSING_USER).sum()) == (
        10,
        15,
    )
    assert transactions.amount.abs().between(5_000, 2_500_000).all()
    assert transactions.amount.equals(transactions.amount.round(2))
    assert transactions.created_at.between("2024-01-01", "2025-03-26 23:59:00").all()
    assert transactions.status.nunique() == 6
    counts_by_user = deduped.user_id[deduped.user_id != MISSING_USER].value_counts()
    assert counts_by_user.var() == pytest.approx(counts_by_user.mean(), rel=0.2)
    assert (transactions.status.str.lower() == "success").mean() == pytest.approx(
        0.85, abs=0.02
    )


def test_details(feeds):
    details = feeds.details.toArrow().to_pandas()
    assert details.detail_id.is_unique and len(details) == pytest.approx(
        5_008 * 1.08, abs=80
    )
    assert (details.transaction_id == MISSING_TRANSACTION).sum() == 5
    assert details.processing_time_ms.isna().sum() == round(len(details) / 100)
    assert (
        details.processing_time_ms.min() == 50
        and (details.processing_time_ms % 1).max() == 0
    )


def test_output_depends_on_seed_but_not_parallelism(spark, settings, feeds):
    with settings({"spark.sql.leafNodeDefaultParallelism": "3"}):
        for actual, expected in zip(generator.generate_feeds(spark), feeds):
            assert_same_rows(actual, expected)
    seed_1_rows, seed_2_rows = (
        rows_of(generator.generate_users(spark, 9, seed)) for seed in (1, 2)
    )
    assert seed_1_rows != seed_2_rows
