"""Score payment anomalies against each user's baseline behavior.

Five features are scored by surprisal (negative log-likelihood), which makes the scores additive.
Each payment is compared with the same user's other payments. For users with few payments, the
baseline is smoothed heavily toward the global statistics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from paystrata.functions.dates import DAY, MINUTE, epoch_seconds
from paystrata.functions.numbers import log_amount, smoothed_rate
from paystrata.operators.joins import join_parent
from paystrata.operators.lookups import split_by_key_bitmap
from paystrata.operators.reshape import union_all
from paystrata.operators.skew import HotKeys
from paystrata.operators.timeline import trailing_sums
from paystrata.plans.silver import find_hot_users
from paystrata.sources.parquet import materialize
from paystrata.tuning import estimated_bytes

BEHAVIOR_COLUMNS = {"hour": "daypart", "method": "payment_method", "channel": "channel"}
DAYPART_HOURS = 3
# Number of payments at which a user's history has the same weight as the global prior.
PRIOR_WEIGHT = 5
VELOCITY_WINDOW_SECONDS = 10 * MINUTE
# Minimum period for estimating a user's velocity, so a single burst cannot set its own baseline.
MIN_HISTORY_SECONDS = 30 * DAY
# Variance floor, so that amount differences within about 10% are never significant.
MIN_LOG_VARIANCE = 0.01
# Each task sorts its payments once per window spec, so keep partitions small enough for memory.
_STORED_BYTES_PER_TASK = 4 * 2**20


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Return five surprisal scores per payment, with ``anomaly_score`` and ``main_reason``.

    ``anomaly_score`` is their sum and ``main_reason`` is the highest-scoring feature. The input
    must include ``payment_method`` and ``channel``.
    """
    output_cols = [
        "transaction_id",
        "user_id",
        "created_at",
        "amount",
        "payment_method",
        "channel",
    ]
    payments = materialize(payments.select(*output_cols), "payments")
    if hot_users := find_hot_users(payments):
        hot_df = payments.filter(hot_users.is_hot())
        regular_df = payments.filter(~hot_users.is_hot())
        with_user_stats = _add_user_stats_by_window(regular_df).unionByName(
            _add_user_stats_by_join(hot_df, hot_users)
        )
    else:
        with_user_stats = _add_user_stats_by_window(payments)
    enriched = join_parent(
        with_user_stats,
        _compute_global_stats(_add_features(payments)),
        list(BEHAVIOR_COLUMNS.values()),
    )
    surprisals = {
        "amount": _amount_surprisal(),
        **{feature: _behavior_surprisal(feature) for feature in BEHAVIOR_COLUMNS},
        "pace": _velocity_surprisal(),
    }
    score_cols = {feature: f"{feature}_surprise" for feature in surprisals}
    reasons = (
        struct(col(name).alias("score"), lit(feature).alias("trait"))
        for feature, name in score_cols.items()
    )
    return (
        enriched.select(
            *output_cols,
            *(surprisals[feature].alias(name) for feature, name in score_cols.items()),
        )
        .withColumn("anomaly_score", sum(map(col, score_cols.values())))
        .withColumn("main_reason", greatest(*reasons)["trait"])
    )


def _add_features(payments: DataFrame) -> DataFrame:
    daypart = floor(hour("created_at") / DAYPART_HOURS)
    return payments.withColumns({"daypart": daypart, "size": log_amount(col("amount"))})


def _log_amount_aggregates() -> list[Column]:
    log_amt = col("size")
    return [
        F.count("*").alias("payments"),
        F.sum(log_amt).alias("size_sum"),
        F.sum(log_amt * log_amt).alias("size_squares"),
    ]


def _total(column: str, *partition_cols: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*partition_cols))


def _add_user_stats_by_window(payments: DataFrame) -> DataFrame:
    """Add features, trailing payment counts and per-user aggregates in a single shuffle."""
    user_window = Window.partitionBy("user_id")
    event_time = col("second")
    velocity_window = user_window.orderBy(event_time).rangeBetween(
        -VELOCITY_WINDOW_SECONDS, 0
    )
    log_amt, count = col("size"), F.count("*")
    parallelism = payments.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, estimated_bytes(payments) // _STORED_BYTES_PER_TASK)
    user_stats = {
        "burst": F.count(event_time).over(velocity_window),
        "history": F.max(event_time).over(user_window)
        - F.min(event_time).over(user_window),
        "payments": count.over(user_window),
        "size_sum": F.sum(log_amt).over(user_window),
        "size_squares": F.sum(log_amt * log_amt).over(user_window),
        **{
            f"same_{feature}": count.over(Window.partitionBy("user_id", column))
            for feature, column in BEHAVIOR_COLUMNS.items()
        },
    }
    return (
        _add_features(payments.repartition(n_partitions, "user_id"))
        .withColumn("second", epoch_seconds(col("created_at")))
        .withColumns(user_stats)
        .drop("second")
    )


def _add_user_stats_by_join(payments: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Add features and user statistics via joins, for hot users too large for a single task."""
    trailing_counts = trailing_sums(
        payments, ["user_id"], "created_at", {"burst": lit(1)}, VELOCITY_WINDOW_SECONDS
    )
    bursts = materialize(trailing_counts.filter("burst > 1"), "bursts")
    join_keys = ["user_id", "created_at"]
    candidates, unmatched = split_by_key_bitmap(payments, bursts, join_keys)
    with_velocity = union_all(
        [unmatched, join_parent(candidates, bursts, join_keys, "left")]
    )
    with_user_stats = join_parent(
        with_velocity,
        _compute_user_stats(_add_features(payments)),
        ["user_id"],
        hot=hot_users,
    )
    category_counts = {
        f"same_{feature}": col(f"same_{feature}")[struct(BEHAVIOR_COLUMNS[feature])]
        for feature in BEHAVIOR_COLUMNS
    }
    return _add_features(with_user_stats).withColumns(category_counts)


def _compute_user_stats(payments: DataFrame) -> DataFrame:
    """Aggregate to one row per user, with a category frequency map for each behavior feature.

    Windows run over pre-aggregated category combinations, so a hot user's partition size is bounded
    by category cardinality. Map keys are wrapped in structs because categories can be null.
    """
    event_time = epoch_seconds(col("created_at"))
    category_counts = {
        feature: _total("payments", "user_id", column)
        for feature, column in BEHAVIOR_COLUMNS.items()
    }

    def build_frequency_map(feature: str) -> Column:
        entry = struct(struct(BEHAVIOR_COLUMNS[feature]), f"same_{feature}")
        return map_from_entries(collect_set(entry)).alias(f"same_{feature}")

    return (
        payments.groupBy("user_id", *BEHAVIOR_COLUMNS.values())
        .agg(
            *_log_amount_aggregates(),
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
        )
        .repartition("user_id")
        .withColumns(
            {f"same_{feature}": count for feature, count in category_counts.items()}
        )
        .groupBy("user_id")
        .agg(
            (F.max("last") - F.min("first")).alias("history"),
            *(
                F.sum(name).alias(name)
                for name in ("payments", "size_sum", "size_squares")
            ),
            *map(build_frequency_map, BEHAVIOR_COLUMNS),
        )
    )


def _compute_global_stats(payments: DataFrame) -> DataFrame:
    """Return global log-amount mean, variance and category shares for each category combination."""
    global_mean = _total("size_sum") / _total("payments")
    global_stats = (
        payments.groupBy(*BEHAVIOR_COLUMNS.values())
        .agg(*_log_amount_aggregates())
        .select(
            *BEHAVIOR_COLUMNS.values(),
            global_mean.alias("common_mean"),
            (_total("size_squares") / _total("payments") - global_mean**2).alias(
                "common_variance"
            ),
            *(
                (_total("payments", column) / _total("payments")).alias(
                    f"common_{feature}"
                )
                for feature, column in BEHAVIOR_COLUMNS.items()
            ),
        )
    )
    return materialize(global_stats, "habits")


def _amount_surprisal() -> Column:
    """Return the log amount's surprisal under a Student's t-distribution, relative to its mode."""
    log_amt = col("size")
    n_others = col("payments") - 1
    other_sum = col("size_sum") - log_amt
    other_squares = col("size_squares") - log_amt * log_amt
    mean = (other_sum + col("common_mean")) / (n_others + 1)
    sum_sq_deviations = zeroifnull(other_squares - try_divide(other_sum**2, n_others))
    variance = smoothed_rate(
        sum_sq_deviations, n_others, col("common_variance"), PRIOR_WEIGHT
    )
    degrees_of_freedom = n_others + PRIOR_WEIGHT
    t_squared = (log_amt - mean) ** 2 / greatest(variance, lit(MIN_LOG_VARIANCE))
    return (degrees_of_freedom + 1) / 2 * log1p(t_squared / degrees_of_freedom)


def _behavior_surprisal(feature: str) -> Column:
    n_matching = col(f"same_{feature}") - 1
    n_others = col("payments") - 1
    return log(
        1 / smoothed_rate(n_matching, n_others, col(f"common_{feature}"), PRIOR_WEIGHT)
    )


def _velocity_surprisal() -> Column:
    """Return the Poisson surprisal of the user's other payments in the velocity window.

    The score is 0 unless the observed count exceeds the expected count.
    """
    observed = col("burst") - 1
    history_seconds = greatest("history", lit(MIN_HISTORY_SECONDS))
    expected = (col("payments") - 1) * VELOCITY_WINDOW_SECONDS / history_seconds
    return when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0.0)
