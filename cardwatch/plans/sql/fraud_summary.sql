-- Headline figures over the investigation view.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT count(*) AS transactions, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged,
       coalesce(sum(CASE WHEN is_fraud_predicted = 1 THEN amount::DECIMAL(18, 2) END), 0)::DOUBLE AS flagged_amount,
       coalesce(count_if(coalesce(is_fraud_predicted, 0) = 1) / nullif(count(*), 0), 0)::DOUBLE AS flag_rate,
       count(fraud_probability) AS scored, count(DISTINCT customer_id) AS customers
FROM investigation_view
