-- Flagged transactions not yet resolved, escalated first, then most suspicious.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT row_number() OVER (ORDER BY (v.triage_status = 'escalated') DESC,
                                   v.fraud_probability DESC, v.transaction_id) AS queue_rank,
       v.transaction_id, v.customer_id, v.amount, v.fraud_probability, v.triage_status,
       t.updated_at AS last_update
FROM investigation_view v LEFT JOIN current_triage_status t ON v.transaction_id = t.transaction_id
WHERE v.is_fraud_predicted = 1 AND v.triage_status IN ('new', 'under_review', 'escalated')
