-- Per customer: spend, activity span, variety, flags, top probability and risk.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT customer_id, count(*) AS transactions, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(DISTINCT transaction_city) AS distinct_cities,
       count(DISTINCT device_type) AS distinct_devices,
       count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged, max(fraud_probability) AS max_probability,
       max(risk_score) AS risk_score, max(customer_home_city) AS customer_home_city
FROM investigation_view GROUP BY customer_id
