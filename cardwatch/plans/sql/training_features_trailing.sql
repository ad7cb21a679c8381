-- Training features with the serving definitions (trailing frames, Sunday-1 weekdays).
WITH base AS (
    SELECT p.transaction_id, try_cast(p."timestamp" AS TIMESTAMP) AS ts, p.customer_id, p.amount,
           p.merchant_category, p.device_type, p.transaction_city, h.customer_age,
           h.customer_home_city, h.home_lat, h.home_lon, h.customer_monthly_limit, h.risk_score,
           p.txn_lat, p.txn_lon, p.is_fraud,
           epoch_us(try_cast(p."timestamp" AS TIMESTAMP)) // 1000000 AS s
    FROM labelled_payments p LEFT JOIN cardholders h ON p.customer_id = h.customer_id
), w AS (
    SELECT *,
        s - lag(s) OVER (PARTITION BY customer_id ORDER BY ts, transaction_id) AS gap,
        count(*) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS cnt24,
        sum(amount::DECIMAL(18, 2)) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)::DOUBLE AS tot24,
        sum(amount::DECIMAL(18, 2)) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)::DOUBLE AS tot30
    FROM base
)
SELECT transaction_id, ts AS "timestamp", customer_id, amount, merchant_category, device_type,
       transaction_city, customer_age, customer_home_city, home_lat, home_lon,
       customer_monthly_limit, risk_score,
       hour(ts)::INTEGER AS hour, (dayofweek(ts) + 1)::INTEGER AS weekday,
       CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour(ts) >= 22 OR hour(ts) <= 5 THEN 1 ELSE 0 END AS is_night_txn,
       CASE WHEN hour(ts) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
       gap AS time_diff_from_last_txn, CASE WHEN gap <= 300 THEN 1 ELSE 0 END AS is_rapid_txn,
       cnt24 AS customer_txn_count_24h, tot24 AS customer_total_amount_24h,
       tot24 / cnt24 AS customer_avg_amount_24h,
       CASE WHEN amount > 500 THEN 1 ELSE 0 END AS is_high_amount,
       CASE WHEN amount > 1000 THEN 1 ELSE 0 END AS is_very_high_amount,
       tot30 AS customer_total_amount_1month,
       CASE WHEN tot30 > customer_monthly_limit THEN 1 ELSE 0 END AS exceeds_monthly_limit,
       amount / (tot24 / cnt24 + 1) AS amount_over_avg24h,
       CASE WHEN amount / (tot24 / cnt24 + 1) > 3 THEN 1 ELSE 0 END AS is_unusual_spending,
       risk_score * amount / 1000 AS risk_amount_interaction,
       CASE WHEN customer_age < 25 THEN 1 ELSE 0 END AS is_young_customer,
       CASE WHEN customer_age > 65 THEN 1 ELSE 0 END AS is_senior_customer,
       txn_lat, txn_lon, is_fraud
FROM w
