"""Transaction features for the fraud models, in two profiles.

``trailing`` (the serving meaning): Sunday-1 weekdays, the gap to the previous
transaction in whole seconds (null for the first), and count, sum and mean of
amounts over the trailing 24 hours and 30 days.

``lifetime`` (the historical training meaning): Monday-0 weekdays, a
fractional-second gap that is 0 for the first transaction, and the "24h" and
"1month" columns taken over the customer's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.columns import (flag, utc_hour, weekday_monday_0,
                                         weekday_sunday_1)
from cardwatch.operators.timeline import customer_timeline

CUSTOMER_ATTRIBUTES = ["customer_age", "customer_home_city", "home_lat", "home_lon",
                       "customer_monthly_limit", "risk_score"]

PAYLOAD_COLUMNS = ["transaction_id", "timestamp", "customer_id", "amount", "merchant_category",
                   "device_type", "transaction_city", "latitude", "longitude"]

DERIVED_COLUMNS = ["hour", "weekday", "is_weekend", "is_night_txn", "is_business_hours",
                   "time_diff_from_last_txn", "is_rapid_txn", "customer_txn_count_24h",
                   "customer_total_amount_24h", "customer_avg_amount_24h", "is_high_amount",
                   "is_very_high_amount", "customer_total_amount_1month",
                   "exceeds_monthly_limit", "amount_over_avg24h", "is_unusual_spending",
                   "risk_amount_interaction", "is_young_customer", "is_senior_customer"]

SERVING_COLUMNS = PAYLOAD_COLUMNS + CUSTOMER_ATTRIBUTES + DERIVED_COLUMNS

TRAINING_COLUMNS = ([c for c in PAYLOAD_COLUMNS if c not in ("latitude", "longitude")]
                    + CUSTOMER_ATTRIBUTES + DERIVED_COLUMNS + ["txn_lat", "txn_lon", "is_fraud"])

# The 22 model inputs, in model order.
MODEL_INPUTS = ["hour", "weekday", "is_weekend", "is_night_txn", "is_business_hours",
                "time_diff_from_last_txn", "is_rapid_txn", "customer_txn_count_24h",
                "customer_total_amount_24h", "customer_avg_amount_24h", "amount",
                "amount_over_avg24h", "is_high_amount", "is_very_high_amount",
                "exceeds_monthly_limit", "is_unusual_spending", "risk_amount_interaction",
                "is_young_customer", "is_senior_customer", "customer_age",
                "customer_monthly_limit", "risk_score"]

# Flag thresholds.
RAPID_GAP_SECONDS = 300
HIGH_AMOUNT = 500
VERY_HIGH_AMOUNT = 1000
UNUSUAL_RATIO = 3
YOUNG_BELOW_AGE = 25
SENIOR_ABOVE_AGE = 65


def customer_attributes(cardholders: DataFrame) -> DataFrame:
    return cardholders.select("customer_id", *CUSTOMER_ATTRIBUTES)


def _calendar(seconds: Column, monday_zero: bool) -> list[Column]:
    hour = utc_hour(seconds)
    if monday_zero:
        weekday = weekday_monday_0(seconds)
        weekend = weekday >= 5
    else:
        weekday = weekday_sunday_1(seconds)
        weekend = weekday.isin(1, 7)
    return [hour.alias("hour"), weekday.alias("weekday"), flag(weekend).alias("is_weekend"),
            flag((hour >= 22) | (hour <= 5)).alias("is_night_txn"),
            flag(hour.between(9, 17)).alias("is_business_hours")]


def _amount_flags(count24: Column, total24: Column, total_month: Column) -> list[Column]:
    amount = F.col("amount")
    mean24 = total24 / count24
    over_avg = amount / (mean24 + 1)
    return [
        count24.alias("customer_txn_count_24h"),
        total24.alias("customer_total_amount_24h"),
        mean24.alias("customer_avg_amount_24h"),
        flag(amount > HIGH_AMOUNT).alias("is_high_amount"),
        flag(amount > VERY_HIGH_AMOUNT).alias("is_very_high_amount"),
        total_month.alias("customer_total_amount_1month"),
        flag(total_month > F.col("customer_monthly_limit")).alias("exceeds_monthly_limit"),
        over_avg.alias("amount_over_avg24h"),
        flag(over_avg > UNUSUAL_RATIO).alias("is_unusual_spending"),
        (F.col("risk_score") * amount / 1000).alias("risk_amount_interaction"),
        flag(F.col("customer_age") < YOUNG_BELOW_AGE).alias("is_young_customer"),
        flag(F.col("customer_age") > SENIOR_ABOVE_AGE).alias("is_senior_customer"),
    ]


def trailing_features(transactions: DataFrame, cardholders: DataFrame,
                      carry: list[str] | None = None, bucket_seconds: int = 3600) -> DataFrame:
    """Serving-profile features: one row per transaction, cardholders left-joined.

    ``transactions`` needs the payload columns used here (``transaction_id``,
    ``timestamp``, ``customer_id``, ``amount``) plus whatever ``carry`` lists.
    """
    timeline = customer_timeline(transactions, bucket_seconds=bucket_seconds,
                                 customer_attributes=customer_attributes(cardholders))
    seconds = F.unix_seconds(F.col("timestamp"))
    gap = seconds - F.floor(F.col("prev_micros") / 1_000_000).cast("long")
    derived = (_calendar(seconds, monday_zero=False)
               + [gap.alias("time_diff_from_last_txn"),
                  flag(gap <= RAPID_GAP_SECONDS).alias("is_rapid_txn")]
               + _amount_flags(F.col("frame_count_24h"),
                               F.col("frame_total_24h").cast("double"),
                               F.col("frame_total_1month").cast("double")))
    base = [c for c in transactions.columns]
    return timeline.select(*base, *CUSTOMER_ATTRIBUTES, *derived)


def lifetime_features(transactions: DataFrame, cardholders: DataFrame,
                      bucket_seconds: int = 3600) -> DataFrame:
    """Lifetime-profile features (whole-history aggregates, Monday-0 weekdays)."""
    timeline = customer_timeline(transactions, frames=(), bucket_seconds=bucket_seconds,
                                 customer_attributes=customer_attributes(cardholders),
                                 lifetime_totals=True)
    seconds = F.unix_seconds(F.col("timestamp"))
    micros = F.unix_micros(F.col("timestamp"))
    has_prev = F.col("prev_micros").isNotNull()
    gap = F.when(has_prev, (micros - F.col("prev_micros")) / 1_000_000).otherwise(F.lit(0.0))
    total = F.col("lifetime_total").cast("double")
    derived = (_calendar(seconds, monday_zero=True)
               + [gap.alias("time_diff_from_last_txn"),
                  flag(has_prev & (gap <= RAPID_GAP_SECONDS)).alias("is_rapid_txn")]
               + _amount_flags(F.col("lifetime_count"), total, total))
    base = [c for c in transactions.columns]
    return timeline.select(*base, *CUSTOMER_ATTRIBUTES, *derived)


def serving_features(transactions: DataFrame, cardholders: DataFrame,
                     bucket_seconds: int = 3600) -> DataFrame:
    """The 34-column serving feature table from clean transactions."""
    return trailing_features(transactions.select(*PAYLOAD_COLUMNS), cardholders,
                             bucket_seconds=bucket_seconds).select(*SERVING_COLUMNS)


def labelled_transactions(labelled: DataFrame) -> DataFrame:
    """Labelled payments with their text timestamp parsed as UTC."""
    from cardwatch.functions.columns import parse_event_time
    return labelled.withColumn("timestamp", parse_event_time(F.col("timestamp")))


def training_features(labelled: DataFrame, cardholders: DataFrame,
                      profile: str = "trailing", bucket_seconds: int = 3600) -> DataFrame:
    """Training features over labelled payments in the chosen profile."""
    rows = labelled_transactions(labelled)
    if profile == "trailing":
        built = trailing_features(rows, cardholders, bucket_seconds=bucket_seconds)
    elif profile == "lifetime":
        built = lifetime_features(rows, cardholders, bucket_seconds=bucket_seconds)
    else:
        raise ValueError(f"unknown feature profile {profile!r}")
    return built.select(*TRAINING_COLUMNS)
