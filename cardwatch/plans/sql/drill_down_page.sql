-- First page (50 rows) of flagged view rows, newest first, then transaction id.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY "timestamp" DESC, transaction_id) - 1 AS position,
           transaction_id, "timestamp", customer_id, amount, merchant_category,
           fraud_probability, triage_status
    FROM investigation_view WHERE is_fraud_predicted = 1)
WHERE position < 50
