"""Customer analytics: value segmentation, activation, retention and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    row_number,
    struct,
    to_json,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from paystrata.functions.dates import days_between, month_index, month_start
from paystrata.functions.money import cents, money_sum, round_to_cents
from paystrata.functions.text import normalize
from paystrata.operators.components import find_components_by_key
from paystrata.operators.joins import join_parent
from paystrata.operators.quantiles import values_at_ranks
from paystrata.operators.ranking import desc_order, rank_all
from paystrata.operators.reshape import pivot_strict, to_long, union_all
from paystrata.operators.skew import find_hot_keys
from paystrata.operators.timeline import fill_gaps
from paystrata.plans.gold import summarize
from paystrata.plans.silver import succeeded
from paystrata.sources.feeds import PAYMENT_METHODS
from paystrata.sources.parquet import materialize

OTHER_METHODS = "other_methods"
SCORE_LEVELS = 5
ACTIVATION_WINDOW_DAYS = 30


def _order_by_revenue_desc() -> list[Column]:
    return desc_order(round_to_cents(col("revenue")), "user_id")


def compute_revenue_pareto(facts: DataFrame) -> DataFrame:
    """Rank all users by revenue, with their decile and cumulative share of total revenue."""
    revenues = summarize(facts, ["user_id"], "revenue")
    return rank_all(
        revenues, _order_by_revenue_desc(), {"cents": cents(col("revenue"))}
    ).select(
        "user_id",
        "revenue",
        "position",
        expr("1 + 10 * (position - 1) DIV row_count").cast("int").alias("decile"),
        try_divide("cents", "cents_total").alias("cumulative_share"),
    )


def pivot_revenue_by_method(facts: DataFrame) -> DataFrame:
    """Pivot each user's revenue by payment method, combining nonstandard methods in one column."""
    method = col("payment_method")
    method_group = when(method.isin(*PAYMENT_METHODS), method).otherwise(OTHER_METHODS)
    revenues = summarize(
        facts.withColumn("method", method_group), ["user_id", "method"], "revenue"
    )
    return pivot_strict(
        revenues, "user_id", "method", "revenue", [*PAYMENT_METHODS, OTHER_METHODS]
    )


def compute_rfm_segments(payments: DataFrame) -> DataFrame:
    """Score each paying user from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles based on the number of users with a strictly worse value, so ties get the
    same score. This needs only four cut points per metric and avoids ranking all users.
    """
    users = materialize(
        payments.filter(succeeded())
        .groupBy("user_id")
        .agg(
            unix_date(F.max("created_at").cast("date")).alias("last_day"),
            count("*").alias("frequency"),
            money_sum(col("amount")).alias("monetary"),
        ),
        "payers",
    )
    metrics = {
        "r_score": col("last_day").cast("double"),
        "f_score": col("frequency").cast("double"),
        "m_score": round_to_cents(col("monetary")),
    }

    def quintile_ranks(size: Column) -> dict[str, Column]:
        levels = range(1, SCORE_LEVELS + 1)
        return {
            f"cut_{level}": ceil(size * level / SCORE_LEVELS) - 1 for level in levels
        }

    values = to_long(users, metrics, "score", "merit")
    cutoff_rows = (
        values_at_ranks(values, ["score"], col("merit"), quintile_ranks)
        .drop("measured")
        .collect()
    )
    cutoffs = {name: [0.0] for name in metrics} | {
        name: points for name, *points in cutoff_rows
    }

    def score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name]), lit(1)
        )

    latest_day = int(cutoffs["r_score"][-1])
    return users.select(
        "user_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(score(name).alias(name) for name in metrics),
        concat(*(score(name).cast("string") for name in metrics)).alias("segment"),
    )


def monthly_top_users(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top users by revenue, with their revenue share and previous-month rank.

    The previous rank may fall outside the top N. It is computed by counting the users ahead of
    each top user, which avoids a full sort of any month.
    """
    dated_facts = facts.filter(succeeded() & isnotnull("transaction_date"))
    with_month = dated_facts.withColumn(
        "month_start", month_start(col("transaction_date"))
    )
    revenues = materialize(
        summarize(with_month, ["month_start", "user_id"], "revenue"), "user-months"
    )
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(*_order_by_revenue_desc())
    )
    top_users = revenues.withColumn("position", rank).filter(col("position") <= top_n)

    # Both broadcasts hold at most ``top_n`` rows per calendar month.
    prev_month_keys = top_users.select(
        add_months("month_start", -1).alias("month_start"), "user_id"
    )
    prev_revenues = revenues.join(
        broadcast(prev_month_keys), ["month_start", "user_id"]
    ).select(
        "month_start",
        col("user_id").alias("leader"),
        round_to_cents(col("revenue")).alias("bar"),
    )
    revenue = round_to_cents(col("revenue"))
    threshold = col("bar")
    top_user_id = col("leader")
    ranks_at_or_above = (revenue > threshold) | (
        (revenue == threshold) & (col("user_id") <= top_user_id)
    )
    prev_ranks = (
        revenues.join(broadcast(prev_revenues), "month_start")
        .filter(ranks_at_or_above)
        .groupBy(
            add_months("month_start", 1).alias("month_start"),
            top_user_id.alias("user_id"),
        )
        .agg(count("*").alias("previous_position"))
    )
    totals = revenues.groupBy("month_start").agg(
        money_sum(col("revenue")).alias("month_revenue")
    )
    return (
        top_users.join(totals, "month_start")
        .join(prev_ranks, ["month_start", "user_id"], "left")
        .select(
            "month_start",
            "user_id",
            "position",
            "revenue",
            (col("revenue") / col("month_revenue")).alias("month_share"),
            "previous_position",
        )
    )


def _aggregate_monthly_user_revenue(payments: DataFrame) -> DataFrame:
    """Sum revenue by user and month, limiting per-user window partitions to one row per month."""
    return (
        payments.filter(succeeded())
        .groupBy("user_id", month_start(col("created_at")).alias("month"))
        .agg(money_sum(col("amount")).alias("revenue"))
    )


def revenue_bridge(payments: DataFrame) -> DataFrame:
    """Break down the month-over-month change in revenue.

    ``revenue`` is ``previous_revenue`` plus new, reactivation and expansion revenue, minus
    contraction and churn. A month has a row if it or the previous month has revenue.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    month = col("month")
    revenue = col("revenue")
    prev_revenue = col("before")
    paid_prev_month = lag(month).over(user_window) == add_months(month, -1)
    active = _aggregate_monthly_user_revenue(payments).withColumns(
        {
            "before": when(paid_prev_month, lag(revenue).over(user_window)).otherwise(
                0.0
            ),
            "is_new": lag(month).over(user_window).isNull(),
            "lapses": ~lead(month).over(user_window).eqNullSafe(add_months(month, 1)),
        }
    )
    churned = active.filter("lapses").select(
        add_months(month, 1).alias("month"),
        lit(0.0).alias("revenue"),
        revenue.alias("before"),
    )

    def sum_change(condition: Column) -> Column:
        return (
            F.abs(
                F.sum(
                    when(condition, cents(revenue) - cents(prev_revenue)).otherwise(0.0)
                )
            )
            / 100
        )

    last_month = F.max(when(revenue > 0, col("month_start"))).over(Window.partitionBy())
    return (
        union_all([active, churned])
        .groupBy(month.alias("month_start"))
        .agg(
            money_sum(prev_revenue).alias("previous_revenue"),
            sum_change(col("is_new")).alias("from_new"),
            sum_change((prev_revenue == 0) & ~col("is_new")).alias("from_returned"),
            sum_change((prev_revenue > 0) & (revenue > prev_revenue)).alias(
                "from_growing"
            ),
            sum_change((revenue > 0) & (revenue < prev_revenue)).alias(
                "lost_to_shrinking"
            ),
            sum_change(revenue == 0).alias("lost_to_lapsed"),
            money_sum(revenue).alias("revenue"),
        )
        .withColumn("last_month", last_month)
        .filter("month_start <= last_month")
        .drop("last_month")
        .orderBy("month_start")
    )


def cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts based on first successful payment month."""
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    user_months = _aggregate_monthly_user_revenue(payments).withColumn(
        "cohort_month", first_month
    )

    def cohort_age(month: Column) -> Column:
        return month_index(month) - month_index(col("cohort_month"))

    activity = (
        user_months.groupBy("cohort_month", "month")
        .agg(
            count("*").alias("active_users"), money_sum(col("revenue")).alias("revenue")
        )
        .withColumn("months_since", cohort_age(col("month")))
        .withColumn("final_age", cohort_age(F.max("month").over(Window.partitionBy())))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_month")),
        )
    )
    gap_filled = fill_gaps(
        activity,
        ["cohort_month"],
        "months_since",
        ["active_users", "revenue"],
        col("final_age"),
    )
    retention = (col("active_users") / col("cohort_users")).alias("retention")
    return gap_filled.select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        retention,
        "revenue",
    )


def compute_signup_activation(users: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the activation funnel and time to first payment for Silver users by sign-up month.

    Durations are whole days, so the date range bounds the distinct values the median must buffer.
    """
    first_success = F.min(when(succeeded(), col("created_at"))).alias("first_success")
    attempts = payments.groupBy("user_id").agg(
        count("*").alias("attempts"), first_success
    )
    wait_days = days_between(col("created_at"), col("first_success"))
    return (
        users.filter(isnotnull("user_id"))
        .join(attempts, "user_id", "left")
        .groupBy(month_start(col("created_at")).alias("signup_month"))
        .agg(
            count("*").alias("signups"),
            count("attempts").alias("tried"),
            count("first_success").alias("paid"),
            count_if(wait_days < 0).alias("paid_before_signup"),
            count_if(wait_days.between(0, ACTIVATION_WINDOW_DAYS)).alias(
                "paid_within_30d"
            ),
            median(when(wait_days >= 0, wait_days)).alias("median_wait_days"),
        )
    )


def linked_accounts(deduped_users: DataFrame) -> DataFrame:
    """Group accounts transitively linked by email, or by name and raw sign-up timestamp."""
    name = normalize(col("name"))
    email = normalize(col("email"))
    signup_key = struct(name.alias("name"), "created_at")
    match_keys = array(
        when(email.contains("@"), to_json(struct(email.alias("email")))),
        when((name != "") & isnotnull("created_at"), to_json(signup_key)),
    )
    users_with_id = deduped_users.filter(isnotnull("user_id"))
    accounts = materialize(
        users_with_id.select("user_id", match_keys.alias("links")), "accounts"
    )
    memberships = accounts.select("user_id", explode("links").alias("link")).dropna()
    roots = find_components_by_key(memberships, "user_id", "link").withColumnRenamed(
        "root", "group_id"
    )

    sizes = roots.groupBy("group_id").agg(count("*").alias("others"))
    account_groups = accounts.join(roots, "user_id", "left").select(
        "user_id", coalesce("group_id", "user_id").alias("group_id")
    )
    hot_keys = find_hot_keys(roots, "group_id", spread_by="user_id")
    return join_parent(
        account_groups, sizes, ["group_id"], "left", hot=hot_keys
    ).select("user_id", "group_id", (zeroifnull("others") + 1).alias("group_size"))
