-- Latest non-null score per (transaction, version) re-decided at threshold 0.5.
SELECT transaction_id, model_version, fraud_probability,
       CASE WHEN fraud_probability >= 0.5::DOUBLE THEN 1 ELSE 0 END AS is_fraud_predicted,
       0.5::DOUBLE AS threshold_used
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                   ORDER BY scored_at DESC) AS rn
      FROM model_scores WHERE fraud_probability IS NOT NULL)
WHERE rn = 1
