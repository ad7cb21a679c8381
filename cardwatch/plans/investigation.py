"""Investigator tables: the joined transaction view and the dashboard pages on it.

The view is one row per serving-feature row with its current model score,
its distance from the cardholder's home and its triage status.  Flagged means
``is_fraud_predicted = 1``; unscored rows are not flagged.

Pages that need no trailing features read ``scored_transactions`` instead: the
same rows, with only the joins that the page uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.functions.columns import (cents, haversine_km, money_sum, ratio, utc_date,
                                         utc_hour_start)
from cardwatch.operators import triage
from cardwatch.operators.ranking import global_row_number
from cardwatch.operators.running import with_earlier
from cardwatch.operators.features import SERVING_COLUMNS, customer_attributes
from cardwatch.operators.scores import current_score
from cardwatch.plans.transactions import build_serving_features, clean_transactions
from cardwatch.session import shared_folder, use_utc
from cardwatch.sources import tables

VIEW_COLUMNS = SERVING_COLUMNS + ["fraud_probability", "is_fraud_predicted", "threshold_used",
                                  "model_version", "distance_from_home", "triage_status"]


def current_triage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current investigation status of each triaged transaction."""
    use_utc(spark)
    return triage.current_status(tables.triage_updates(spark, data_dir))


def triage_backlog_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog size and age per current status and analyst, plus per-status totals."""
    return triage.backlog(current_triage_status(spark, data_dir))


def investigation_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between triage statuses, with the hours investigations stay before each move."""
    use_utc(spark)
    shared_folder(spark)
    return triage.flow(tables.triage_updates(spark, data_dir))


def _with_score(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    score = current_score(tables.model_scores(spark, data_dir)).select(
        "transaction_id", "fraud_probability", "is_fraud_predicted", "threshold_used",
        "model_version")
    return rows.join(score, "transaction_id", "left")


def _with_status(rows: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``triage_status`` ('new' without an update) and the time of the last update."""
    status = current_triage_status(spark, data_dir).select(
        "transaction_id", F.col("status").alias("_status"), F.col("updated_at").alias("last_update"))
    return rows.join(status, "transaction_id", "left").withColumn(
        "triage_status", F.coalesce(F.col("_status"), F.lit("new"))).drop("_status")


def _distance_from_home() -> Column:
    return haversine_km(F.col("latitude"), F.col("longitude"), F.col("home_lat"), F.col("home_lon"))


def investigation_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per transaction: features, current score, distance and triage status."""
    scored = _with_score(build_serving_features(spark, data_dir), spark, data_dir)
    return _with_status(scored, spark, data_dir).withColumn(
        "distance_from_home", _distance_from_home()).select(*VIEW_COLUMNS)


def scored_transactions(spark: SparkSession, data_dir: str,
                        attributes: tuple[str, ...] = ()) -> DataFrame:
    """Clean transactions with their current score and the named cardholder attributes."""
    rows = clean_transactions(spark, data_dir)
    if attributes:
        holders = customer_attributes(tables.cardholders(spark, data_dir))
        rows = rows.join(holders.select("customer_id", *attributes), "customer_id", "left")
    return _with_score(rows, spark, data_dir)


def _flagged() -> Column:
    return F.coalesce(F.col("is_fraud_predicted"), F.lit(0)) == 1


def _volume() -> list[Column]:
    flagged = _flagged()
    return [F.count(F.lit(1)).alias("transactions"),
            F.sum(cents(F.col("amount"))).alias("_total"),
            F.count_if(flagged).alias("flagged"),
            F.sum(F.when(flagged, cents(F.col("amount"))).otherwise(F.lit(0).cast("decimal(18,2)")))
            .alias("_flagged_amount")]


def _volume_out() -> list[Column]:
    return [F.col("transactions"), F.col("_total").cast("double").alias("total_amount"),
            F.col("flagged"), F.col("_flagged_amount").cast("double").alias("flagged_amount"),
            ratio(F.col("flagged"), F.col("transactions")).alias("flag_rate")]


def transactions_in_range(spark: SparkSession, data_dir: str, date_range: str = "7d",
                          as_of=None) -> DataFrame:
    """View rows in a dashboard date range: 'today', '7d', '30d' or 'all'.

    ``as_of`` defaults to the latest transaction time in the view.
    """
    if date_range not in ("today", "7d", "30d", "all"):
        raise ValueError(f"unknown date range {date_range!r}")
    rows = clean_transactions(spark, data_dir).select("transaction_id", "customer_id", "timestamp", "amount")
    if date_range != "all":
        if as_of is None:
            # The rows are cleaned once and then give both the latest time and the result.
            shared_folder(spark)
            rows = rows.checkpoint()
            as_of = rows.agg(F.max("timestamp")).first()[0]
        end, ts = F.lit(as_of).cast("timestamp"), F.col("timestamp")
        if date_range == "today":
            within = utc_date(F.unix_seconds(ts)) == utc_date(F.unix_seconds(end))
        else:
            within = ts > end - F.expr(f"INTERVAL {7 if date_range == '7d' else 30} DAYS")
        rows = rows.where((ts <= end) & within)
    return _with_score(rows, spark, data_dir).select(*rows.columns, "fraud_probability", "is_fraud_predicted")


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over the whole view."""
    view = scored_transactions(spark, data_dir)
    return view.agg(*_volume(), F.count("fraud_probability").alias("scored"),
                    F.count_distinct("customer_id").alias("customers")).select(
        *_volume_out(), "scored", "customers")


def fraud_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions and flagged fraud."""
    view = scored_transactions(spark, data_dir)
    return view.groupBy(utc_date(F.unix_seconds("timestamp")).alias("event_date")).agg(
        *_volume()).select("event_date", *_volume_out())


def fraud_trend_hourly_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly flagged-fraud trend per merchant category."""
    view = scored_transactions(spark, data_dir)
    return view.groupBy(utc_hour_start(F.unix_seconds("timestamp")).alias("hour_start"),
                        "merchant_category").agg(*_volume()).select(
        "hour_start", "merchant_category", *_volume_out())


def fraud_trend_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flagged-fraud trend per device type."""
    view = scored_transactions(spark, data_dir)
    return view.groupBy(utc_date(F.unix_seconds("timestamp")).alias("event_date"),
                        "device_type").agg(*_volume()).select(
        "event_date", "device_type", *_volume_out())


def fraud_alerts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k flagged transactions with the highest fraud probability.

    ``orderBy().limit(k)`` plans as a per-partition top-k merged once, so only
    k rows per partition move.
    """
    view = scored_transactions(spark, data_dir)
    top = view.where(_flagged()).orderBy(F.col("fraud_probability").desc(),
                                         F.col("transaction_id").asc()).limit(k)
    top = _with_status(top, spark, data_dir)
    w = Window.orderBy(F.col("fraud_probability").desc(), F.col("transaction_id").asc())
    return top.select(F.row_number().over(w).alias("alert_rank"), "transaction_id",
                      "customer_id", "timestamp", "amount", "fraud_probability",
                      "model_version", "triage_status")


#: Pages that end within this many rows come from each task's top rows, merged in one task.
TOP_ROWS = 10_000


def drill_down_page(spark: SparkSession, data_dir: str, customer_id: str | None = None,
                    merchant_category: str | None = None, min_amount: float | None = None,
                    flagged_only: bool = True, page: int = 0, page_size: int = 50) -> DataFrame:
    """One page of the filtered view, newest first (then transaction id).

    Pages beyond ``TOP_ROWS`` rows are numbered by a sort over the whole cluster.
    """
    view = scored_transactions(spark, data_dir)
    if customer_id is not None:
        view = view.where(F.col("customer_id") == customer_id)
    if merchant_category is not None:
        view = view.where(F.col("merchant_category") == merchant_category)
    if min_amount is not None:
        view = view.where(F.col("amount") >= min_amount)
    if flagged_only:
        view = view.where(_flagged())
    view = view.select("transaction_id", "timestamp", "customer_id", "amount", "merchant_category",
                       "fraud_probability")
    order, end = [F.col("timestamp").desc(), F.col("transaction_id").asc()], (page + 1) * page_size
    if end <= TOP_ROWS:
        numbered = view.orderBy(*order).limit(end).withColumn("_row", F.row_number().over(Window.orderBy(*order)))
    else:
        numbered = global_row_number(view, order, "_row")
    rows = numbered.withColumn("position", (F.col("_row") - 1).cast("long")).where(
        F.col("position").between(page * page_size, end - 1))
    return _with_status(rows, spark, data_dir).select(
        "position", "transaction_id", "timestamp", "customer_id", "amount", "merchant_category",
        "fraud_probability", "triage_status")


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction city: volume, flagged fraud, centroid, mean distance and risk mark."""
    view = scored_transactions(spark, data_dir, ("home_lat", "home_lon"))
    risk = tables.cities(spark, data_dir).select(
        F.col("city").alias("transaction_city"), "high_risk")
    per_city = view.groupBy("transaction_city").agg(
        *_volume(), F.avg("latitude").alias("centroid_lat"),
        F.avg("longitude").alias("centroid_lon"),
        F.avg(_distance_from_home()).alias("mean_distance_km"))
    # The city list is a fixed reference table, so broadcasting it is safe.
    return per_city.join(F.broadcast(risk), "transaction_city", "left").select(
        "transaction_city", *_volume_out(), "centroid_lat", "centroid_lon", "mean_distance_km",
        "high_risk")


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: spend, activity span, variety, flags, top probability and risk."""
    view = scored_transactions(spark, data_dir)
    profiles = view.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount")).alias("total_amount"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count_distinct("transaction_city").alias("distinct_cities"),
        F.count_distinct("device_type").alias("distinct_devices"),
        F.count_if(_flagged()).alias("flagged"),
        F.max("fraud_probability").alias("max_probability"))
    # Attributes join one row per customer, not every transaction of a busy one.
    holders = customer_attributes(tables.cardholders(spark, data_dir)).groupBy("customer_id").agg(
        F.max("risk_score").alias("risk_score"),
        F.max("customer_home_city").alias("customer_home_city"))
    return profiles.join(holders, "customer_id", "left")


def open_alert_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, unresolved transactions: escalated first, then most suspicious."""
    view = scored_transactions(spark, data_dir)
    flagged = view.where(_flagged()).select(
        "transaction_id", "customer_id", "amount", "fraud_probability")
    queue = _with_status(flagged, spark, data_dir).where(
        F.col("triage_status").isin(*triage.OPEN_STATUSES))
    order = [(F.col("triage_status") == "escalated").desc(), F.col("fraud_probability").desc(),
             F.col("transaction_id").asc()]
    return global_row_number(queue, order, "queue_rank").select(
        "queue_rank", "transaction_id", "customer_id", "amount", "fraud_probability",
        "triage_status", "last_update")


def _city_key(city: Column) -> Column:
    """City names compared after trimming spaces and ignoring case."""
    return F.lower(F.trim(city))


def high_risk_city_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and flagged fraud in high-risk cities, by cardholders at home or away."""
    view = scored_transactions(spark, data_dir, ("customer_home_city",))
    ref = tables.cities(spark, data_dir).select(
        F.col("city"), F.col("high_risk"), _city_key(F.col("city")).alias("_key"))
    matched = view.join(F.broadcast(ref), _city_key(F.col("transaction_city")) == F.col("_key"))
    home = _city_key(F.col("customer_home_city"))
    home_status = (F.when(home == F.col("_key"), "home")
                   .when(F.col("customer_home_city").isNotNull(), "away").otherwise("unknown"))
    return matched.where(F.col("high_risk") == 1).groupBy(
        "city", home_status.alias("home_status")).agg(
        F.count(F.lit(1)).alias("transactions"), money_sum(F.col("amount")).alias("total_amount"),
        F.count_if(_flagged()).alias("flagged"),
        F.count_distinct("customer_id").alias("customers"))


DRIFT_LOOKBACK_DAYS = 30


def merchant_category_drift(spark: SparkSession, data_dir: str,
                            lookback_days: int = DRIFT_LOOKBACK_DAYS) -> DataFrame:
    """Daily share of transactions and of flagged fraud per merchant category, with drift.

    For each UTC day and merchant category (as stored): its transactions and
    flagged transactions, its share of the day's transactions and of the day's
    flagged ones, the same shares over the previous ``lookback_days`` days
    (the day itself excluded; null without history), and the drift of the
    flagged share from its trailing value.  The per-day table is small (days x
    categories), so the day totals and trailing sums are windows over it.
    """
    view = scored_transactions(spark, data_dir)
    daily = view.groupBy(utc_date(F.unix_seconds("timestamp")).alias("event_date"),
                         "merchant_category").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(_flagged()).alias("flagged"))
    per_day = Window.partitionBy("event_date")
    day_no = F.unix_date(F.col("event_date"))
    trailing = (Window.partitionBy("merchant_category").orderBy(day_no)
                .rangeBetween(-lookback_days, -1))
    day_totals = daily.withColumn("_day_n", F.sum("transactions").over(per_day)) \
        .withColumn("_day_f", F.sum("flagged").over(per_day))
    all_days = (day_totals.select("event_date", "_day_n", "_day_f").distinct()
                .withColumn("_d", F.unix_date(F.col("event_date"))))
    # One row per day: bounded by the time span, so a single ordered window is fine.
    back = Window.orderBy("_d").rangeBetween(-lookback_days, -1)
    all_days = all_days.select("event_date", F.sum("_day_n").over(back).alias("_back_n"),
                               F.sum("_day_f").over(back).alias("_back_f"))
    out = (day_totals.withColumn("_cat_n", F.sum("transactions").over(trailing))
           .withColumn("_cat_f", F.sum("flagged").over(trailing))
           .join(all_days, "event_date"))
    share = ratio(F.col("transactions"), F.col("_day_n"))
    flagged_share = ratio(F.col("flagged"), F.col("_day_f"))
    trailing_share = F.when(F.col("_back_n") > 0,
                            ratio(F.coalesce(F.col("_cat_n"), F.lit(0)), F.col("_back_n")))
    trailing_flagged = F.when(F.col("_back_f") > 0,
                              ratio(F.coalesce(F.col("_cat_f"), F.lit(0)), F.col("_back_f")))
    return out.select(
        "event_date", "merchant_category", "transactions", "flagged",
        share.alias("share"), flagged_share.alias("flagged_share"),
        trailing_share.alias("trailing_share"), trailing_flagged.alias("trailing_flagged_share"),
        (flagged_share - trailing_flagged).alias("flagged_share_drift"))


NEW_DEVICE_DAYS = 30


def new_device_transactions(spark: SparkSession, data_dir: str,
                            days: int = NEW_DEVICE_DAYS) -> DataFrame:
    """Transactions on a device type the customer has not used in the previous ``days`` days.

    Only customers with an earlier transaction are considered (a first
    transaction is not a device switch).  ``last_device_use`` is the previous
    use of the same device type by the customer, null if never; the current
    score and triage status are those of the investigation view.
    """
    from cardwatch.operators.previous import with_previous
    shared_folder(spark)
    view = _with_status(scored_transactions(spark, data_dir), spark, data_dir).select(
        "transaction_id", "customer_id", "timestamp", "device_type", "amount",
        "fraud_probability", "is_fraud_predicted", "triage_status").checkpoint()
    same_device = with_previous(view, ["timestamp"], prefix="dev_",
                                keys=["customer_id", "device_type"])
    any_device = with_previous(view.select("transaction_id", "customer_id", "timestamp"),
                               ["timestamp"], prefix="any_")
    joined = same_device.join(any_device.select("transaction_id", "any_timestamp"),
                              "transaction_id")
    gap_ok = (F.col("dev_timestamp").isNull()
              | (F.col("timestamp") - F.col("dev_timestamp") > F.expr(f"INTERVAL {days} DAYS")))
    return joined.where(F.col("any_timestamp").isNotNull() & F.col("device_type").isNotNull()
                        & gap_ok).select(
        "transaction_id", "customer_id", "timestamp", "device_type",
        F.col("dev_timestamp").alias("last_device_use"), "amount", "fraud_probability",
        F.coalesce(F.col("is_fraud_predicted"), F.lit(0)).alias("is_fraud_predicted"),
        "triage_status")


CASE_GAP_HOURS = 24


def fraud_cases(spark: SparkSession, data_dir: str, gap_hours: float = CASE_GAP_HOURS) -> DataFrame:
    """Each customer's flagged transactions grouped into cases, so that a burst is worked as one.

    A transaction belongs to the case of the customer's flagged transaction before it unless
    more than ``gap_hours`` lie between them.
    """
    flagged = scored_transactions(spark, data_dir).where(_flagged()).select(
        "transaction_id", "customer_id", "timestamp", "amount", "transaction_city", "fraud_probability")
    rows = _with_status(flagged, spark, data_dir).drop("last_update")
    keys, order = ["customer_id"], ["timestamp", "transaction_id"]
    rows = with_earlier(rows, keys, order, maxima={"_previous": F.col("timestamp")})
    gap = F.unix_micros("timestamp") - F.unix_micros("_previous")
    begins = F.when(F.col("_previous").isNull() | (gap > int(gap_hours * 3_600_000_000)), F.col("timestamp"))
    rows = with_earlier(rows.withColumn("_begins", begins), keys, order, maxima={"_began": F.col("_begins")})
    return rows.groupBy("customer_id", F.coalesce("_begins", "_began").alias("case_start")).agg(
        F.max("timestamp").alias("case_end"), F.count(F.lit(1)).alias("flagged"),
        money_sum(F.col("amount")).alias("flagged_amount"), F.max("fraud_probability").alias("max_probability"),
        F.count_distinct("transaction_city").alias("cities"),
        F.count_if(F.col("triage_status") != "resolved").alias("unresolved"))


HIT_WITHIN_DAYS = 14


def compromise_points(spark: SparkSession, data_dir: str, days: int = HIT_WITHIN_DAYS) -> DataFrame:
    """Per date and place (city and merchant category), how many customers were hit by fraud soon after.

    A customer is hit if one of the next ``days`` dates has a flagged transaction of theirs.  ``lift``
    compares the place with all customers who paid anywhere on that date, so places where cards
    were copied stand out.
    """
    shared_folder(spark)
    rows = scored_transactions(spark, data_dir).select(
        "customer_id", utc_date(F.unix_seconds("timestamp")).alias("event_date"), _flagged().alias("flagged"),
        F.lower("transaction_city").alias("transaction_city"),
        F.lower("merchant_category").alias("merchant_category")).distinct().checkpoint()
    # Every flagged date marks the dates before it, so hits are found by equality, not by a range.
    marked = rows.where("flagged").select("customer_id", "event_date").distinct().select(
        "customer_id", F.explode(F.sequence(F.date_sub("event_date", days), F.date_sub("event_date", 1)))
        .alias("event_date")).distinct().withColumn("hit", F.lit(True))
    visits = rows.where(~F.col("flagged")).drop("flagged").join(marked, ["customer_id", "event_date"], "left")
    per_date = visits.select("customer_id", "event_date", "hit").distinct().groupBy("event_date").agg(
        F.count(F.lit(1)).alias("_all"), F.count("hit").alias("_all_hit"))
    places = visits.where(F.col("transaction_city").isNotNull() & F.col("merchant_category").isNotNull()).groupBy(
        "event_date", "transaction_city", "merchant_category").agg(
        F.count(F.lit(1)).alias("customers"), F.count("hit").alias("hit_customers"))
    expected = F.col("customers") * F.col("_all_hit") / F.col("_all")
    return places.join(per_date, "event_date").select(
        *places.columns, expected.alias("expected_hits"),
        F.try_divide(F.col("hit_customers").cast("double"), expected).alias("lift"))
