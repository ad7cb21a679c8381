-- View rows of the last 7 days up to the latest transaction time.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT transaction_id, customer_id, "timestamp", amount, fraud_probability, is_fraud_predicted
FROM investigation_view
WHERE "timestamp" <= (SELECT max("timestamp") FROM investigation_view)
  AND "timestamp" > (SELECT max("timestamp") FROM investigation_view) - INTERVAL 7 DAY
