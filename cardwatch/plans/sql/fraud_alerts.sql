-- The 100 flagged transactions with the highest fraud probability.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT row_number() OVER (ORDER BY fraud_probability DESC, transaction_id)::INTEGER AS alert_rank,
       transaction_id, customer_id, "timestamp", amount, fraud_probability, model_version,
       triage_status
FROM investigation_view WHERE is_fraud_predicted = 1
ORDER BY fraud_probability DESC, transaction_id LIMIT 100
