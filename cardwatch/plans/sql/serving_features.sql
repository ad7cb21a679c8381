-- Serving features over clean transactions, with plain range frames.
-- needs: clean_transactions
-- Expects a view clean_transactions (see clean_transactions.sql) and cardholders.
WITH base AS (
    SELECT c.*, h.customer_age, h.customer_home_city, h.home_lat, h.home_lon,
           h.customer_monthly_limit, h.risk_score,
           epoch_us(c."timestamp") // 1000000 AS s
    FROM clean_transactions c LEFT JOIN cardholders h ON c.customer_id = h.customer_id
), win AS (
    SELECT *,
        s - lag(s) OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id) AS gap,
        count(*) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS cnt24,
        sum(amount::DECIMAL(18, 2)) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)::DOUBLE AS tot24,
        sum(amount::DECIMAL(18, 2)) OVER (PARTITION BY customer_id ORDER BY s
                       RANGE BETWEEN 2592000 PRECEDING AND CURRENT ROW)::DOUBLE AS tot30
    FROM base
)
SELECT transaction_id, "timestamp", customer_id, amount, merchant_category, device_type,
       transaction_city, latitude, longitude, customer_age, customer_home_city, home_lat,
       home_lon, customer_monthly_limit, risk_score,
       hour("timestamp")::INTEGER AS hour,
       (dayofweek("timestamp") + 1)::INTEGER AS weekday,
       CASE WHEN dayofweek("timestamp") IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour("timestamp") >= 22 OR hour("timestamp") <= 5 THEN 1 ELSE 0 END AS is_night_txn,
       CASE WHEN hour("timestamp") BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
       gap AS time_diff_from_last_txn,
       CASE WHEN gap <= 300 THEN 1 ELSE 0 END AS is_rapid_txn,
       cnt24 AS customer_txn_count_24h,
       tot24 AS customer_total_amount_24h,
       tot24 / cnt24 AS customer_avg_amount_24h,
       CASE WHEN amount > 500 THEN 1 ELSE 0 END AS is_high_amount,
       CASE WHEN amount > 1000 THEN 1 ELSE 0 END AS is_very_high_amount,
       tot30 AS customer_total_amount_1month,
       CASE WHEN tot30 > customer_monthly_limit THEN 1 ELSE 0 END AS exceeds_monthly_limit,
       amount / (tot24 / cnt24 + 1) AS amount_over_avg24h,
       CASE WHEN amount / (tot24 / cnt24 + 1) > 3 THEN 1 ELSE 0 END AS is_unusual_spending,
       risk_score * amount / 1000 AS risk_amount_interaction,
       CASE WHEN customer_age < 25 THEN 1 ELSE 0 END AS is_young_customer,
       CASE WHEN customer_age > 65 THEN 1 ELSE 0 END AS is_senior_customer
FROM win
