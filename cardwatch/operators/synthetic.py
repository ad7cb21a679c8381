"""Synthetic cardholders and labelled transactions for training.

Each generator is a distributed table operator: rows come from existing ids or
``spark.range``, and every random choice is a hash draw of (seed, salt, row
key), so the same parameters give the same rows under any partitioning.  No
wall clock is read; times are relative to an ``as_of`` parameter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.draws import pick, uniform, uniform_int, uuid_from, weighted_index
from cardwatch.operators.ranking import global_row_number

# Home and transaction cities: name, latitude, longitude, high risk (1) or not (0).
CITY_LIST = [
    ("Boston", 42.3601, -71.0589, 0),
    ("New York", 40.7128, -74.0060, 1),
    ("Chicago", 41.8781, -87.6298, 1),
    ("San Francisco", 37.7749, -122.4194, 1),
    ("Los Angeles", 34.0522, -118.2437, 1),
    ("Houston", 29.7604, -95.3698, 0),
    ("Seattle", 47.6062, -122.3321, 0),
    ("Miami", 25.7617, -80.1918, 0),
]
# Merchant categories and device types of generated transactions.
MERCHANTS = ["Grocery", "Electronics", "Restaurants", "Gas", "Travel", "Clothing", "Entertainment"]
DEVICES = ["Mobile", "Web", "Tablet"]
# Monthly limits a generated cardholder can have.
LIMITS = [500, 1000, 2500, 5000]
MIN_AGE, MAX_AGE = 18, 75

DEFAULT_SEED = 42
DEFAULT_AS_OF = "2026-10-31 23:59:59"
DAYS_BACK = 60
LOCATION_JITTER = 0.02
MIN_AMOUNT = 5.0
AMOUNT_LIMIT_FACTOR = 1.5

# Fraud label rules: probability each fires when it applies.
OVER_LIMIT_FACTOR = 1.3
P_OVER_LIMIT = 0.5
HIGH_RISK_SCORE = 8
P_HIGH_RISK_AWAY = 0.25
P_TABLET = 0.05
BASE_FRAUD_RATE = 0.02

# Risk score: points by age, limit and city, a 2-point bonus drawn with
# probability 0.30, uniform noise 0 to 2, capped at 10.
P_RISK_BONUS = 0.30
RISK_BONUS = 2
MAX_RISK = 10


def _city_field(index: Column, field: int) -> Column:
    return F.element_at(F.array(*[F.lit(c[field]) for c in CITY_LIST]), index + 1)


def risk_points(age: Column, limit: Column, high_risk_city: Column) -> Column:
    """The fixed part of the risk score; null inputs take the lowest points."""
    age_pts = F.when(age < 25, 2).when(age > 60, 1).otherwise(0)
    limit_pts = F.when(limit >= 5000, 3).when(limit >= 2500, 2).otherwise(1)
    city_pts = F.when(high_risk_city, 2).otherwise(1)
    return age_pts + limit_pts + city_pts


def risk_score(fixed_points: Column, seed: int, key: Column) -> Column:
    """Fixed points plus the random bonus and noise, capped at 10."""
    bonus = F.when(uniform(seed, "risk_bonus", key) < P_RISK_BONUS, RISK_BONUS).otherwise(0)
    noise = uniform_int(seed, "risk_noise", key, 0, 2)
    return F.least(F.lit(MAX_RISK), fixed_points + bonus + noise).cast("int")


def generate_cardholders(ids: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One synthetic cardholder per distinct non-null ``customer_id`` of ``ids``."""
    key = F.col("customer_id")
    city = F.floor(uniform(seed, "home", key) * len(CITY_LIST)).cast("int")
    base = ids.select("customer_id").where(key.isNotNull()).distinct().select(
        "customer_id",
        uniform_int(seed, "age", key, MIN_AGE, MAX_AGE).alias("customer_age"),
        _city_field(city, 0).alias("customer_home_city"),
        _city_field(city, 1).alias("home_lat"), _city_field(city, 2).alias("home_lon"),
        pick(LIMITS, seed, "limit", key).alias("customer_monthly_limit"),
        (_city_field(city, 3) == 1).alias("_hr"))
    fixed = risk_points(F.col("customer_age"), F.col("customer_monthly_limit"), F.col("_hr"))
    return base.select("customer_id", "customer_age", "customer_home_city", "home_lat", "home_lon",
                       "customer_monthly_limit", risk_score(fixed, seed, key).alias("risk_score"))


def score_cardholder_risk(cardholders: DataFrame, cities: DataFrame,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Recompute the rule-based risk score of existing cardholders.

    A home city is high-risk when it matches a high-risk row of ``cities``
    after trimming spaces and ignoring case.  ``cities`` is a small fixed
    reference table, broadcast to the cardholders.
    """
    risky = (cities.where(F.col("high_risk") == 1)
             .select(F.lower(F.trim(F.col("city"))).alias("_city")).distinct())
    joined = cardholders.join(F.broadcast(risky),
                              F.lower(F.trim(F.col("customer_home_city"))) == F.col("_city"),
                              "left")
    fixed = risk_points(F.col("customer_age"), F.col("customer_monthly_limit"),
                        F.col("_city").isNotNull())
    return joined.select("customer_id", risk_score(fixed, seed, F.col("customer_id"))
                         .alias("risk_score"))


def sample_customers(customers: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` draws (draw_id 0..n-1), each a cardholder chosen uniformly with replacement.

    Cardholders are numbered 0..m-1 by a distributed global ordering; each draw
    hashes to an index and is joined to it, so nothing is collected.
    """
    spark = customers.sparkSession
    numbered = global_row_number(customers.select("customer_id"),
                                 [F.col("customer_id").asc()], "_idx")
    m = numbered.count()
    if m == 0:
        raise ValueError("cannot sample from an empty customer table")
    draws = spark.range(n).select(
        F.col("id").alias("draw_id"),
        (F.floor(uniform(seed, "customer", F.col("id")) * m) + 1).cast("long").alias("_idx"))
    return draws.join(numbered, "_idx").select("draw_id", "customer_id")


def generate_transactions(customers: DataFrame, n: int, seed: int = DEFAULT_SEED,
                          as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """``n`` unlabelled transactions for customers drawn uniformly from ``customers``."""
    draws = sample_customers(customers, n, seed)
    limits = customers.select("customer_id", "customer_monthly_limit")
    key = F.col("draw_id")
    city = F.floor(uniform(seed, "city", key) * len(CITY_LIST)).cast("int")
    jitter = lambda salt: (uniform(seed, salt, key) * 2 - 1) * LOCATION_JITTER
    days_back = uniform_int(seed, "days", key, 0, DAYS_BACK)
    when = F.to_timestamp(F.lit(as_of)) - F.make_interval(days=days_back)
    amount = F.round(F.lit(MIN_AMOUNT) + uniform(seed, "amount", key)
                     * (F.col("customer_monthly_limit") * AMOUNT_LIMIT_FACTOR - MIN_AMOUNT), 2)
    return draws.join(limits, "customer_id").select(
        uuid_from(seed, "transaction", key).alias("transaction_id"),
        "customer_id",
        F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("timestamp"),
        amount.alias("amount"),
        pick(MERCHANTS, seed, "merchant", key).alias("merchant_category"),
        pick(DEVICES, seed, "device", key).alias("device_type"),
        _city_field(city, 0).alias("transaction_city"),
        (_city_field(city, 1) + jitter("lat")).alias("txn_lat"),
        (_city_field(city, 2) + jitter("lon")).alias("txn_lon"))


def fraud_label(amount: Column, limit: Column, risk: Column, city: Column, home_city: Column,
                device: Column, seed: int, key: Column,
                base_rate: float = BASE_FRAUD_RATE) -> Column:
    """1 when any of four independent rule draws fires; rules needing nulls do not fire."""
    over_limit = (amount > limit * OVER_LIMIT_FACTOR) & (uniform(seed, "over_limit", key) < P_OVER_LIMIT)
    away = ((risk >= HIGH_RISK_SCORE) & (city != home_city)
            & (uniform(seed, "risky_away", key) < P_HIGH_RISK_AWAY))
    tablet = (device == "Tablet") & (uniform(seed, "tablet", key) < P_TABLET)
    background = uniform(seed, "background", key) < base_rate
    fired = (F.coalesce(over_limit, F.lit(False)) | F.coalesce(away, F.lit(False))
             | F.coalesce(tablet, F.lit(False)) | background)
    return F.when(fired, 1).otherwise(0)


def label_fraud(transactions: DataFrame, customers: DataFrame, seed: int = DEFAULT_SEED,
                base_rate: float = BASE_FRAUD_RATE) -> DataFrame:
    """Transactions left-joined to customers, with ``is_fraud`` from the label rules."""
    attrs = customers.select("customer_id", "customer_monthly_limit", "risk_score",
                             "customer_home_city")
    joined = transactions.join(attrs, "customer_id", "left")
    label = fraud_label(F.col("amount"), F.col("customer_monthly_limit"), F.col("risk_score"),
                        F.col("transaction_city"), F.col("customer_home_city"),
                        F.col("device_type"), seed, F.col("transaction_id"), base_rate)
    return joined.select(*transactions.columns, label.alias("is_fraud"))


def temporal_profile(transactions: DataFrame, hour_weights: list[float] | None = None,
                     weekday_weights: list[float] | None = None, seed: int = DEFAULT_SEED,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Redraw each transaction's time so hours and weekdays follow the given weights.

    ``weekday_weights`` runs Monday to Sunday.  The day is drawn among the 61
    days ending on as_of's date, the hour by ``hour_weights``, minute and
    second uniformly.  A time after as_of moves back 7 days, which keeps its
    hour and weekday.
    """
    hours = hour_weights or [1.0] * 24
    weekdays = weekday_weights or [1.0] * 7
    if len(hours) != 24 or len(weekdays) != 7:
        raise ValueError("need 24 hour weights and 7 weekday weights")
    import datetime as dt
    end = dt.datetime.fromisoformat(as_of)
    days = [end.date() - dt.timedelta(days=DAYS_BACK - i) for i in range(DAYS_BACK + 1)]
    day_weights = [weekdays[d.weekday()] for d in days]
    key = F.col("transaction_id")
    day_index = weighted_index(day_weights, uniform(seed, "day", key))
    day = F.element_at(F.array(*[F.lit(d) for d in days]), day_index + 1)
    hour = weighted_index(hours, uniform(seed, "hour", key))
    seconds = (hour * 3600 + uniform_int(seed, "minute", key, 0, 59) * 60
               + uniform_int(seed, "second", key, 0, 59))
    ts = F.timestamp_seconds(F.unix_seconds(F.to_timestamp(day)) + seconds)
    limit = F.to_timestamp(F.lit(as_of))
    ts = F.when(ts > limit, ts - F.expr("INTERVAL 7 DAYS")).otherwise(ts)
    return transactions.select(key, F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
