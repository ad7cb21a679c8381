-- The 22 model inputs per serving row, nulls and NaN as 0, gap, limit and risk as doubles.
-- needs: clean_transactions, serving_features
SELECT transaction_id, coalesce(hour, 0) AS hour, coalesce(weekday, 0) AS weekday,
       coalesce(is_weekend, 0) AS is_weekend, coalesce(is_night_txn, 0) AS is_night_txn,
       coalesce(is_business_hours, 0) AS is_business_hours,
       coalesce(time_diff_from_last_txn::DOUBLE, 0) AS time_diff_from_last_txn,
       coalesce(is_rapid_txn, 0) AS is_rapid_txn,
       coalesce(customer_txn_count_24h, 0) AS customer_txn_count_24h,
       coalesce(CASE WHEN isnan(customer_total_amount_24h) THEN 0 ELSE customer_total_amount_24h END, 0) AS customer_total_amount_24h,
       coalesce(CASE WHEN isnan(customer_avg_amount_24h) THEN 0 ELSE customer_avg_amount_24h END, 0) AS customer_avg_amount_24h,
       coalesce(CASE WHEN isnan(amount) THEN 0 ELSE amount END, 0) AS amount,
       coalesce(CASE WHEN isnan(amount_over_avg24h) THEN 0 ELSE amount_over_avg24h END, 0) AS amount_over_avg24h,
       coalesce(is_high_amount, 0) AS is_high_amount,
       coalesce(is_very_high_amount, 0) AS is_very_high_amount,
       coalesce(exceeds_monthly_limit, 0) AS exceeds_monthly_limit,
       coalesce(is_unusual_spending, 0) AS is_unusual_spending,
       coalesce(CASE WHEN isnan(risk_amount_interaction) THEN 0 ELSE risk_amount_interaction END, 0) AS risk_amount_interaction,
       coalesce(is_young_customer, 0) AS is_young_customer,
       coalesce(is_senior_customer, 0) AS is_senior_customer,
       coalesce(customer_age, 0) AS customer_age,
       coalesce(customer_monthly_limit::DOUBLE, 0) AS customer_monthly_limit,
       coalesce(risk_score::DOUBLE, 0) AS risk_score
FROM serving_features
