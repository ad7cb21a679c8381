-- Daily flagged-fraud trend per device type.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT "timestamp"::DATE AS event_date, device_type, count(*) AS transactions,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged,
       coalesce(sum(CASE WHEN is_fraud_predicted = 1 THEN amount::DECIMAL(18, 2) END), 0)::DOUBLE AS flagged_amount,
       (count_if(coalesce(is_fraud_predicted, 0) = 1) / count(*))::DOUBLE AS flag_rate
FROM investigation_view GROUP BY 1, 2
