-- The first alerting score of each transaction (earliest time, then version).
SELECT transaction_id, model_version, fraud_probability, threshold_used, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY scored_at, model_version) AS rn
    FROM model_scores
    WHERE fraud_probability IS NOT NULL AND fraud_probability >= threshold_used)
WHERE rn = 1
