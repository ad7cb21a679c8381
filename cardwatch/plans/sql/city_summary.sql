-- Per transaction city: volume, flagged fraud, centroid, mean distance and risk mark.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT v.transaction_city, count(*) AS transactions,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged,
       coalesce(sum(CASE WHEN is_fraud_predicted = 1 THEN amount::DECIMAL(18, 2) END), 0)::DOUBLE AS flagged_amount,
       (count_if(coalesce(is_fraud_predicted, 0) = 1) / count(*))::DOUBLE AS flag_rate,
       avg(v.latitude) AS centroid_lat, avg(v.longitude) AS centroid_lon,
       avg(distance_from_home) AS mean_distance_km, max(c.high_risk) AS high_risk
FROM investigation_view v LEFT JOIN cities c ON c.city = v.transaction_city
GROUP BY v.transaction_city
