-- Per cardholder, rows whose trailing 30-day spend exceeds the monthly limit.
-- needs: clean_transactions, serving_features
SELECT customer_id, max(customer_monthly_limit) AS customer_monthly_limit,
       count_if(exceeds_monthly_limit = 1) AS breaches,
       min(CASE WHEN exceeds_monthly_limit = 1 THEN "timestamp" END) AS first_breach_ts,
       max(customer_total_amount_1month) AS max_total_1month
FROM serving_features GROUP BY customer_id HAVING count_if(exceeds_monthly_limit = 1) > 0
