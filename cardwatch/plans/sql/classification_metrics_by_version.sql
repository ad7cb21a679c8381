-- Accuracy, precision, recall, F1 and false positive rate per model version.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.transaction_id, l.model_version, l.fraud_probability, l.threshold_used, p.is_fraud
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), c AS (
    SELECT model_version,
           count_if(is_fraud = 1 AND fraud_probability >= threshold_used) AS tp,
           count_if(is_fraud = 0 AND fraud_probability >= threshold_used) AS fp,
           count_if(is_fraud = 1 AND fraud_probability < threshold_used) AS fn,
           count_if(is_fraud = 0 AND fraud_probability < threshold_used) AS tn
    FROM scored GROUP BY model_version
)
SELECT model_version, tp + fp + fn + tn AS "rows",
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0)::DOUBLE AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)::DOUBLE AS f1_score,
       coalesce(fp / nullif(fp + tn, 0), 0)::DOUBLE AS false_positive_rate
FROM c
