"""Generate seeded synthetic raw feeds of any size.

Every value is a function of the seed and row number, so generation needs no shuffle and produces
the same data on any cluster.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    explode,
    greatest,
    lit,
    map_from_arrays,
    rint,
    sequence,
    upper,
    when,
)

from paystrata.functions import draws
from paystrata.functions.dates import (
    DAY,
    MINUTE,
    add_seconds,
    format_day,
    timestamp_literal,
)
from paystrata.functions.numbers import truncate
from paystrata.functions.text import capitalize, padded_id
from paystrata.session import map_concurrently
from paystrata.sources.csv_files import write_csv
from paystrata.sources.delivery import Delivery
from paystrata.sources.feeds import Layer
from paystrata.synthetic.defects import (
    Defects,
    inject_detail_defects,
    spoil_transactions,
    inject_user_defects,
)

# Distribution parameters: date ranges, amounts, weights (in percent) and latencies.
FIRST_SIGNUP, SIGNUP_DAYS = date(2023, 1, 1), 701
FIRST_PAYMENT = date(2024, 1, 1)
PAYMENT_DAYS = 451
LOWEST_AMOUNT, HIGHEST_AMOUNT = 5_000, 2_500_000
STATUS_WEIGHTS = {"success": 85, "failed": 15}
DETAIL_COUNT_WEIGHTS = {1: 92, 2: 8}
METHOD_WEIGHTS = {"card": 45, "pse": 20, "cash": 10, "wallet": 15, "bank_transfer": 10}
CHANNEL_WEIGHTS = {"web": 30, "mobile": 55, "api": 15}
MEAN_LATENCY_MS = {"web": 800, "mobile": 600, "api": 250}
LATENCY_SPREAD, LOWEST_LATENCY_MS = 0.4, 50.0

# Each synthetic given or family name concatenates three of these syllables.
SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "la",
    "me",
    "ni",
    "ño",
    "pu",
    "rá",
    "se",
    "ti",
    "vo",
)


def generate_users(spark: SparkSession, count: int, seed: int) -> DataFrame:
    """Generate users with sequential IDs, synthetic names and unique emails."""
    row_no = col("row_no")

    def generate_name(salt: str) -> Column:
        syllables = (
            draws.choice(seed, f"{salt}:{i}", row_no, SYLLABLES) for i in range(3)
        )
        return capitalize(concat(*syllables))

    day_offset = draws.random_int(seed, "signup", row_no, SIGNUP_DAYS).cast("int")
    return _numbered_rows(spark, count).withColumns(
        {
            "user_id": _user_id(row_no),
            "name": concat_ws(
                " ", generate_name("given name"), generate_name("family name")
            ),
            "email": concat(
                lit("user"), row_no.cast("string"), lit("@payments.example")
            ),
            "created_at": format_day(date_add(lit(FIRST_SIGNUP), day_offset)),
        }
    )


def generate_transactions(
    spark: SparkSession, count: int, num_users: int, seed: int
) -> DataFrame:
    """Generate transactions uniformly across users and time, with three status casing variants."""
    row_no, status = col("row_no"), col("status")
    amount_range = HIGHEST_AMOUNT - LOWEST_AMOUNT
    amount = LOWEST_AMOUNT + draws.random_uniform(seed, "amount", row_no) * amount_range
    minute_offset = draws.random_int(seed, "time", row_no, PAYMENT_DAYS * DAY // MINUTE)
    created_at = add_seconds(timestamp_literal(FIRST_PAYMENT), minute_offset * MINUTE)
    status_variants = [status, upper(status), capitalize(status)]
    return (
        _numbered_rows(spark, count)
        .withColumns(
            {
                "transaction_id": padded_id("T", row_no, 7),
                "user_id": _user_id(
                    draws.random_int(seed, "payer", row_no, num_users) + 1
                ),
                "amount": rint(amount * 100) / 100,
                "status": draws.weighted_choice(seed, "status", row_no, STATUS_WEIGHTS),
                "created_at": created_at.cast("string"),
            }
        )
        .withColumn("status", draws.choice(seed, "casing", row_no, status_variants))
    )


def generate_details(transactions: DataFrame, seed: int) -> DataFrame:
    """Generate one or two details per transaction row, deriving IDs from its unique ``row_no``."""
    row_no = col("row_no")
    detail_count = draws.weighted_choice(seed, "details", row_no, DETAIL_COUNT_WEIGHTS)
    mean_latency = map_from_arrays(
        lit(list(MEAN_LATENCY_MS)), lit(list(MEAN_LATENCY_MS.values()))
    )
    latency = mean_latency[col("channel")] * (
        1 + LATENCY_SPREAD * draws.normal(seed, "latency", row_no)
    )
    return (
        transactions.withColumn("nth", explode(sequence(lit(1), detail_count)))
        .withColumn("row_no", (row_no - 1) * max(DETAIL_COUNT_WEIGHTS) + col("nth"))
        .select(
            row_no,
            padded_id("D", row_no, 8).alias("detail_id"),
            "transaction_id",
            draws.weighted_choice(seed, "method", row_no, METHOD_WEIGHTS).alias(
                "payment_method"
            ),
            draws.weighted_choice(seed, "channel", row_no, CHANNEL_WEIGHTS).alias(
                "channel"
            ),
        )
        .withColumn(
            "processing_time_ms", greatest(truncate(latency), lit(LOWEST_LATENCY_MS))
        )
    )


def generate_feeds(
    spark: SparkSession,
    num_users: int = 500,
    num_transactions: int = 5_000,
    seed: int = 42,
    defects: Defects = Defects(),
) -> Layer:
    """Generate all three feeds with defects. Each duplicate transaction gets its own details."""
    users = inject_user_defects(generate_users(spark, num_users, seed), defects, seed)
    clean_transactions = generate_transactions(spark, num_transactions, num_users, seed)
    transactions = _renumber_duplicates(
        spoil_transactions(clean_transactions, defects, seed), num_transactions
    )
    details = inject_detail_defects(generate_details(transactions, seed), defects, seed)
    return Layer(_renumber_duplicates(users, num_users), transactions, details)


def write_delivery(feeds: Layer, folder: str) -> Delivery:
    """Overwrite one CSV output per feed in ``folder`` as refresh input, preserving row order."""
    spark = feeds.users.sparkSession
    tables = {feed.name: df.select(*feed.columns) for feed, df in feeds.by_feed()}
    map_concurrently(
        spark, lambda name: write_csv(tables[name], f"{folder}/{name}"), tables
    )
    return Delivery(folder)


def _numbered_rows(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(1, count + 1).toDF("row_no")


def _user_id(number: Column) -> Column:
    return padded_id("U", number, 5)


def _renumber_duplicates(df: DataFrame, original_count: int) -> DataFrame:
    offset = when(col("is_copy"), original_count).otherwise(0)
    return df.withColumn("row_no", col("row_no") + offset).drop("is_copy")
