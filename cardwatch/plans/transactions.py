"""Jobs over the payment log: cleaning, data-quality reports and features.

Every public function takes ``(spark, data_dir)``, reads the named tables under
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.columns import (cents, haversine_km, money_sum, utc_date, utc_hour,
                                         weekday_sunday_1)
from cardwatch.operators import cleaning, features
from cardwatch.operators.patterns import risky_patterns
from cardwatch.session import fresh_path, shared_folder, use_utc
from cardwatch.sources import tables

RECORD_ID = ["topic", "partition", "offset"]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean_transactions(tables.payment_messages(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, trimmed row per transaction id: the latest valid copy."""
    return _clean(spark, data_dir)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per validation outcome, plus valid copies superseded and ids kept."""
    use_utc(spark)
    checked = cleaning.with_outcome(cleaning.parse_payload(tables.payment_messages(spark, data_dir)))
    valid = F.col("outcome") == "valid"
    totals = checked.agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in cleaning.OUTCOMES],
        F.count_distinct(F.when(valid, F.trim(F.col("transaction_id")))).alias("kept"))
    totals = totals.withColumn("superseded", F.col("valid") - F.col("kept"))
    names = cleaning.OUTCOMES + ["superseded", "kept"]
    long = totals.unpivot([], names, "outcome", "records")
    return long.where(F.col("outcome").isin("superseded", "kept") | (F.col("records") > 0))


def parse_payload_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON-object payload with known fields typed and other top-level keys kept."""
    messages = tables.payment_messages(spark, data_dir)
    text = cleaning.utf8_text(F.col("value"))
    known = F.array(*[F.lit(f) for f in cleaning.PAYLOAD_FIELDS])
    parsed = messages.where(cleaning.is_json_object(text)).select(
        "partition", "offset",
        F.from_json(text, cleaning.PAYLOAD_SCHEMA).alias("p"),
        F.from_json(text, "map<string,string>").alias("all_keys"))
    return parsed.where(F.col("all_keys").isNotNull()).select(
        "partition", "offset", *[F.col("p")[f].alias(f) for f in cleaning.PAYLOAD_FIELDS],
        F.map_filter("all_keys", lambda k, v: ~F.array_contains(known, k)).alias("extra"))


def redelivered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that arrived more than once as valid payloads."""
    use_utc(spark)
    valid = cleaning.valid_trimmed(cleaning.parse_payload(tables.payment_messages(spark, data_dir)))
    version = [c for c in cleaning.CLEAN_COLUMNS if c != "transaction_id"]
    per_version = valid.groupBy("transaction_id", *version).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    per_id = per_version.groupBy("transaction_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts")).where(F.col("copies") >= 2)
    kept = cleaning.keep_latest(valid).select("transaction_id", F.col("amount").alias("kept_amount"))
    return per_id.join(kept, "transaction_id", "left").select(
        "transaction_id", F.col("copies").cast("long"), F.col("distinct_versions").cast("long"),
        "first_ts", "last_ts", "kept_amount")


def unknown_customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions per customer id that matches no cardholder exactly."""
    per_customer = _clean(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount")).alias("total_amount"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    known = tables.cardholders(spark, data_dir).select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti")


def duplicate_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition, log records that were landed more than once."""
    per_record = tables.payment_messages(spark, data_dir).groupBy(*RECORD_ID).agg(
        F.count(F.lit(1)).alias("n"))
    dup = F.col("n") > 1
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("n").alias("rows"),
        F.min(F.when(dup, F.col("offset"))).alias("min_offset"),
        F.max(F.when(dup, F.col("offset"))).alias("max_offset"),
        F.max(dup.cast("int")).alias("_has_dup"),
    ).where(F.col("_has_dup") == 1).select(
        "topic", "partition", "records", F.col("rows").cast("long"),
        (F.col("rows") - F.col("records")).cast("long").alias("duplicate_rows"),
        "min_offset", "max_offset")


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from event time to log append time per event day."""
    use_utc(spark)
    records = tables.payment_messages(spark, data_dir).dropDuplicates(RECORD_ID)
    valid = cleaning.valid_trimmed(
        cleaning.parse_payload(records.withColumnRenamed("timestamp", "appended_at"),
                               keep=["appended_at"]), keep=["appended_at"])
    lag = (F.unix_micros("appended_at") - F.unix_micros("timestamp")) / 1_000_000
    return valid.select(utc_date(F.unix_seconds("timestamp")).alias("event_date"),
                        lag.alias("lag")).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag_seconds"),
        F.count_if(F.col("lag") > 3600).alias("late_1h"),
        F.count_if(F.col("lag") > 86400).alias("late_1d"),
        F.count_if(F.col("lag") < 0).alias("early"))


def hot_customers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k customers with most clean transactions (boundary ties kept), with share and rank.

    Only the k largest counts reach the driver: ranks follow from them, since
    every customer ranked above a selected one is itself selected.
    """
    shared_folder(spark)
    counts = _clean(spark, data_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions")).checkpoint()
    top = [r[0] for r in counts.select("transactions")
           .orderBy(F.col("transactions").desc()).limit(k).collect()]
    if not top:
        return counts.select("customer_id", "transactions", F.lit(0.0).alias("share"),
                             F.lit(1).alias("rank")).limit(0)
    total = counts.agg(F.sum("transactions")).first()[0]
    rank = None
    for value in sorted(set(top), reverse=True):
        r = 1 + sum(1 for t in top if t > value)
        rank = (F.when(F.col("transactions") == value, F.lit(r)) if rank is None
                else rank.when(F.col("transactions") == value, F.lit(r)))
    return counts.where(F.col("transactions") >= min(top)).select(
        "customer_id", "transactions", (F.col("transactions") / F.lit(total)).alias("share"),
        rank.cast("int").alias("rank"))


def build_serving_features(spark: SparkSession, data_dir: str,
                           bucket_seconds: int = 3600) -> DataFrame:
    """Serving features over the whole log.

    The clean transactions feed both the per-row timeline and its per-bucket
    summary, so they are checkpointed to the shared folder first: the log is
    scanned, parsed and deduplicated once, and the lineage is cut.
    """
    use_utc(spark)
    shared_folder(spark)
    clean = _clean(spark, data_dir).checkpoint()
    return features.serving_features(clean, tables.cardholders(spark, data_dir),
                                     bucket_seconds=bucket_seconds)


def write_serving_features(df: DataFrame, path: str) -> None:
    """Write the feature table partitioned by event date.

    Rows leave the feature plan hashed by customer and hour bucket, so every
    task holds every date; the rebalance hint lets adaptive execution regroup
    them by date into evenly sized files (splitting busy dates) instead of
    one small file per task and date.
    """
    (df.withColumn("event_date", utc_date(F.unix_seconds("timestamp")))
     .hint("rebalance", "event_date")
     .write.mode("overwrite").partitionBy("event_date").parquet(path))


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving feature table, write it partitioned by event date, read it back."""
    path = fresh_path(spark, "serving_features")
    write_serving_features(build_serving_features(spark, data_dir), path)
    return spark.read.parquet(path).select(*features.SERVING_COLUMNS)


def rapid_or_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions within 5 minutes of the previous one or over 3x the trailing 24h mean."""
    f = build_serving_features(spark, data_dir)
    return f.where((F.col("is_rapid_txn") == 1) | (F.col("is_unusual_spending") == 1)).select(
        "transaction_id", "customer_id", "timestamp", "amount", "time_diff_from_last_txn",
        "customer_avg_amount_24h", "is_rapid_txn", "is_unusual_spending")


def monthly_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cardholder: transactions whose trailing 30-day spend exceeds the monthly limit."""
    f = build_serving_features(spark, data_dir)
    over = F.col("exceeds_monthly_limit") == 1
    return f.groupBy("customer_id").agg(
        F.max("customer_monthly_limit").alias("customer_monthly_limit"),
        F.count_if(over).alias("breaches"),
        F.min(F.when(over, F.col("timestamp"))).alias("first_breach_ts"),
        F.max("customer_total_amount_1month").alias("max_total_1month"),
    ).where(F.col("breaches") > 0)


def distance_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine km between each transaction and its cardholder's home."""
    clean = _clean(spark, data_dir).select("transaction_id", "customer_id", "latitude", "longitude")
    homes = tables.cardholders(spark, data_dir).select("customer_id", "home_lat", "home_lon")
    return clean.join(homes, "customer_id", "left").select(
        "transaction_id", "customer_id",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("home_lat"),
                     F.col("home_lon")).alias("distance_from_home_km"))


def hour_weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, amount and distinct customers by UTC weekday and hour."""
    seconds = F.unix_seconds("timestamp")
    return _clean(spark, data_dir).select(
        weekday_sunday_1(seconds).alias("weekday"), utc_hour(seconds).alias("hour"),
        "customer_id", cents(F.col("amount")).alias("amt")).groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amt").cast("double").alias("total_amount"),
        F.count_distinct("customer_id").alias("distinct_customers"))


def approx_amount_quantiles_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 amounts per merchant category (mergeable sketches)."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    return _clean(spark, data_dir).groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"), q.alias("q")).select(
        "merchant_category", "transactions", F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and approximate distinct customers per UTC day (HyperLogLog++)."""
    return _clean(spark, data_dir).groupBy(
        utc_date(F.unix_seconds("timestamp")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.greatest(F.approx_count_distinct("customer_id", 0.01), F.lit(1))
        .cast("double").alias("approx_customers"))


def training_features_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with whole-history aggregates and Monday-0 weekdays."""
    use_utc(spark)
    return features.training_features(tables.labelled_payments(spark, data_dir),
                                      tables.cardholders(spark, data_dir), profile="lifetime")


def training_features_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training features with the serving definitions."""
    use_utc(spark)
    return features.training_features(tables.labelled_payments(spark, data_dir),
                                      tables.cardholders(spark, data_dir), profile="trailing")


TRAIT_FLAGS = ["is_weekend", "is_night_txn", "is_business_hours", "is_rapid_txn", "is_high_amount",
               "is_very_high_amount", "exceeds_monthly_limit", "is_unusual_spending", "is_young_customer",
               "is_senior_customer"]


def fraud_patterns(spark: SparkSession, data_dir: str, min_share: str = "0.005",
                   min_lift: str = "2") -> DataFrame:
    """Combinations of transaction traits with unusually much fraud, as a start for rules.

    Traits are the merchant category, the device type, the flags that are set, and
    ``away_from_home`` where the transaction's city isn't the cardholder's.
    """
    def place(city: str) -> Column:
        return F.lower(F.trim(F.col(city)))

    traits = [F.concat(F.lit(f"{name}="), F.col(name)) for name in ("merchant_category", "device_type")]
    traits += [F.when(F.col(name) == 1, F.lit(name)) for name in TRAIT_FLAGS]
    traits.append(F.when(place("transaction_city") != place("customer_home_city"), F.lit("away_from_home")))
    rows = training_features_trailing(spark, data_dir).select(
        F.array_compact(F.array(*traits)).alias("traits"), (F.col("is_fraud") == 1).alias("positive"))
    return risky_patterns(rows, min_share, min_lift)


def model_input_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 model inputs per serving row, ordered, null-filled and typed."""
    from cardwatch.operators.model_inputs import model_inputs
    return model_inputs(build_serving_features(spark, data_dir))


# Travel faster than this between consecutive transactions is physically implausible.
MAX_TRAVEL_KMH = 900.0
MIN_TRAVEL_KM = 100.0


def impossible_travel(spark: SparkSession, data_dir: str, max_speed_kmh: float = MAX_TRAVEL_KMH,
                      min_distance_km: float = MIN_TRAVEL_KM) -> DataFrame:
    """Transactions too far from the customer's previous one for the time between them.

    For each clean transaction and the same customer's previous transaction (by
    time, then id): the great-circle distance between their coordinates, the
    time between them, and the implied speed.  Listed when the distance is at
    least ``min_distance_km`` and the speed exceeds ``max_speed_kmh`` (or no
    time passed at all).  Rows with missing coordinates are not listed.
    """
    from cardwatch.operators.previous import with_previous
    use_utc(spark)
    shared_folder(spark)
    clean = _clean(spark, data_dir).select(
        "transaction_id", "customer_id", "timestamp", "transaction_city", "latitude",
        "longitude").checkpoint()
    paired = with_previous(clean, ["timestamp", "transaction_city", "latitude", "longitude"])
    distance = haversine_km(F.col("prev_latitude"), F.col("prev_longitude"),
                            F.col("latitude"), F.col("longitude"))
    gap = (F.unix_micros("timestamp") - F.col("prev_micros")) / 1_000_000
    speed = F.when(gap > 0, distance / (gap / 3600))
    return paired.select(
        "transaction_id", "customer_id", "timestamp", "transaction_city",
        F.col("prev_transaction_id").alias("previous_transaction_id"),
        F.col("prev_timestamp").alias("previous_timestamp"),
        F.col("prev_transaction_city").alias("previous_city"),
        distance.alias("distance_km"), gap.alias("gap_seconds"), speed.alias("speed_kmh"),
    ).where((F.col("distance_km") >= min_distance_km)
            & ((F.col("gap_seconds") == 0) | (F.col("speed_kmh") > max_speed_kmh)))
