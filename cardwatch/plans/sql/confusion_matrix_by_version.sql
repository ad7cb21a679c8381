-- Outcome counts of each model version at its own threshold on labelled payments.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.transaction_id, l.model_version, l.fraud_probability, l.threshold_used, p.is_fraud
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
)
SELECT model_version,
       count_if(is_fraud = 1 AND fraud_probability >= threshold_used) AS true_positives,
       count_if(is_fraud = 0 AND fraud_probability >= threshold_used) AS false_positives,
       count_if(is_fraud = 1 AND fraud_probability < threshold_used) AS false_negatives,
       count_if(is_fraud = 0 AND fraud_probability < threshold_used) AS true_negatives
FROM scored GROUP BY model_version
