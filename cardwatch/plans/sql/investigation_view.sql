-- One row per serving feature row with current score, distance from home and triage status.
-- needs: clean_transactions, serving_features, current_triage_status
WITH score AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id
                                     ORDER BY scored_at DESC, model_version DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
)
SELECT f.*, s.fraud_probability, s.is_fraud_predicted, s.threshold_used, s.model_version,
       CASE WHEN f.latitude IS NOT NULL AND f.longitude IS NOT NULL
                 AND f.home_lat IS NOT NULL AND f.home_lon IS NOT NULL THEN
       2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin(radians(f.home_lat - f.latitude) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(f.home_lat))
             * pow(sin(radians(f.home_lon - f.longitude) / 2), 2)))) END AS distance_from_home,
       coalesce(t.status, 'new') AS triage_status
FROM serving_features f
LEFT JOIN score s ON f.transaction_id = s.transaction_id
LEFT JOIN current_triage_status t ON f.transaction_id = t.transaction_id
