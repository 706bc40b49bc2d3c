"""Key-level reconciliation of KPI tables against the fact table or a previous version."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paystrata.functions.money import round_to_cents
from paystrata.operators.dedup import split_duplicate_candidates
from paystrata.operators.reshape import union_all, union_labelled
from paystrata.plans import gold
from paystrata.plans.quality import QualityError

Tables = Mapping[str, DataFrame]

CHECKED_MEASURES = (
    "total_transactions",
    "total_amount",
    "revenue",
    "success_rate",
    "failure_rate",
)

_KEY = ("table_name", "key_1", "key_2")
_TOLERANCE = 1e-12


def recount(facts: gold.Facts) -> DataFrame:
    """Recompute the checked measures for every key of all six KPI tables from the facts alone.

    Transactions with a single fact are counted within their partition. The others are shuffled
    once to collect their dimension values, then counted under each of their keys. A distinct count
    per key would buffer and shuffle every transaction once per table. For ``CountedFacts``, only
    the split into these two groups is reused, not the precomputed counts.
    """

    def build_keys_sql(prefix: str = "") -> str:
        return f"array({', '.join(_key_struct_sql(name, prefix) for name in gold.KPI_KEYS)})"

    key_cols = dict.fromkeys(column for key in gold.KPI_KEYS.values() for column in key)
    distinct_keys_sql = f"array_distinct(flatten(transform(places, place -> {build_keys_sql('place.')})))"
    if isinstance(facts, gold.CountedFacts):
        facts_df, splits = facts.rows, facts.apart
    else:
        facts_df, splits = facts, split_duplicate_candidates(facts, "transaction_id")
    duplicate_candidates, unique_rows = (
        df.filter(isnotnull("transaction_id")) for df in splits
    )
    counts = (
        duplicate_candidates.groupBy("transaction_id")
        .agg(collect_set(struct(*key_cols)).alias("places"))
        .selectExpr(
            f"inline(if(size(places) = 1, {build_keys_sql('places[0].')}, {distinct_keys_sql}))"
        )
        .union(unique_rows.selectExpr(f"inline({build_keys_sql()})"))
        .groupBy(*_KEY)
        .agg(count("*").alias("transactions"))
    )
    keyed_facts = facts_df.selectExpr(f"inline({build_keys_sql()})", "amount", "status")
    sums = gold.summarize(
        keyed_facts, _KEY, "total_amount", "revenue", "success_facts", "failed_facts"
    )
    transaction_count = zeroifnull(F.max("transactions"))
    return (
        union_all([sums, counts])
        .groupBy(*_KEY)
        .agg(
            transaction_count.alias("total_transactions"),
            F.max("total_amount").alias("total_amount"),
            F.max("revenue").alias("revenue"),
            try_divide(F.max("success_facts"), transaction_count).alias("success_rate"),
            try_divide(F.max("failed_facts"), transaction_count).alias("failure_rate"),
        )
    )


def reconcile_kpis(tables: Tables, recomputed: DataFrame | None = None) -> DataFrame:
    """Count the ``keys`` checked and those that mismatch the facts, per KPI table and measure.

    The ``rows`` measure flags missing, extra or duplicate keys. ``example_key`` is one of the
    mismatched keys. Pass ``recomputed`` to reuse an existing ``recount`` result.
    """
    facts = tables[gold.FACTS]
    expected = recount(facts) if recomputed is None else recomputed
    is_empty_overall_row = expr(
        f"table_name = '{gold.OVERALL}' AND total_transactions <=> 0"
    )
    actual = _union_keyed_kpis(tables).filter(~is_empty_overall_row)

    def compare_measure(measure: str) -> Column:
        actual_value = col("claimed")[measure]
        expected_value = col("expected")[measure]
        is_close = actual_value.eqNullSafe(expected_value) | (
            F.abs(actual_value - expected_value) <= _TOLERANCE * expected_value
        )
        return struct(
            lit(measure).alias("measure"), (~is_close.eqNullSafe(True)).alias("wrong")
        )

    key = concat_ws(" / ", "key_1", "key_2")
    counts = (
        _align_by_key({"claimed": actual, "expected": expected})
        .select(
            *_KEY, inline(array(*map(compare_measure, ("rows", *CHECKED_MEASURES))))
        )
        .groupBy("table_name", "measure")
        .agg(
            count("*").alias("keys"),
            count_if("wrong").alias("wrong_keys"),
            F.min(when(col("wrong"), key)).alias("example_key"),
        )
    )
    checks_sql = ", ".join(
        f"('{name}', '{measure}')"
        for name in gold.KPI_KEYS
        for measure in ("rows", *_measure_columns(tables[name]))
    )
    all_checks = facts.sparkSession.sql(
        f"SELECT * FROM VALUES {checks_sql} AS checks(table_name, measure)"
    )
    return (
        all_checks.join(counts, ["table_name", "measure"], "left")
        .fillna(0)
        .withColumn("agrees", col("wrong_keys") == 0)
    )


def enforce(tables: Tables, recomputed: DataFrame | None = None) -> None:
    """Raise ``QualityError`` unless every KPI table reconciles with the facts."""
    errors = [
        f"{row.table_name} has wrong {row.measure} for {row.wrong_keys} of {row.keys} keys"
        for row in reconcile_kpis(tables, recomputed).filter("NOT agrees").collect()
    ]
    if errors:
        raise QualityError("; ".join(sorted(errors)))


def find_restatements(old: Tables, new: Tables) -> DataFrame:
    """Find the keys that a new version ``added``, ``removed``, or ``restated`` in volume or amount."""
    before, after = col("old"), col("new")
    same_amount = round_to_cents(before.total_amount).eqNullSafe(
        round_to_cents(after.total_amount)
    )
    change_type = (
        when(before["rows"] == 0, "added")
        .when(after["rows"] == 0, "removed")
        .when(
            (before.total_transactions != after.total_transactions) | ~same_amount,
            "restated",
        )
    )
    aligned = _align_by_key(
        {"old": _union_keyed_kpis(old), "new": _union_keyed_kpis(new)}
    )
    return aligned.filter(change_type.isNotNull()).select(
        *_KEY,
        change_type.alias("change"),
        before.total_transactions.alias("old_transactions"),
        after.total_transactions.alias("new_transactions"),
        before.total_amount.alias("old_amount"),
        after.total_amount.alias("new_amount"),
    )


def _key_struct_sql(name: str, prefix: str = "") -> str:
    """Build SQL for a struct of a KPI table's name and its key as two string fields."""
    key_cols = (prefix + column for column in gold.KPI_KEYS[name])
    key_1, key_2, *_ = (f"string({key})" for key in (*key_cols, "NULL", "NULL"))
    return f"struct('{name}' AS table_name, {key_1} AS key_1, {key_2} AS key_2)"


def _measure_columns(df: DataFrame) -> dict[str, str]:
    """Map each checked measure present in a KPI table to its column name."""
    columns = {
        name.replace("total_amount_success", "revenue"): name for name in df.columns
    }
    return {
        measure: columns[measure] for measure in CHECKED_MEASURES if measure in columns
    }


def _union_keyed_kpis(tables: Tables) -> DataFrame:
    def select_keyed_measures(name: str) -> DataFrame:
        measure_exprs = (
            f"{column} AS {measure}"
            for measure, column in _measure_columns(tables[name]).items()
        )
        return tables[name].selectExpr(
            f"inline(array({_key_struct_sql(name)}))", *measure_exprs
        )

    return union_all(map(select_keyed_measures, gold.KPI_KEYS))


def _align_by_key(sides: Tables) -> DataFrame:
    """Return one row per key, with a struct per side holding its ``rows`` count and measures."""

    def aggregate_side(side: str) -> Column:
        measure_exprs = (
            f"max({name}) FILTER (WHERE side = '{side}') AS {name}"
            for name in CHECKED_MEASURES
        )
        return expr(
            f"struct(count_if(side = '{side}') AS rows, {', '.join(measure_exprs)}) AS {side}"
        )

    return union_labelled(sides, "side").groupBy(*_KEY).agg(*map(aggregate_side, sides))
