-- Metrics of each model version at the thresholds 0.20, 0.25, ..., 0.70.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.transaction_id, l.model_version, l.fraud_probability, l.threshold_used, p.is_fraud
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), th AS (
    SELECT unnest([0.20, 0.25, 0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70]::DOUBLE[]) AS threshold
), c AS (
    SELECT v.model_version, th.threshold,
           count_if(s.is_fraud = 1 AND s.fraud_probability >= th.threshold) AS tp,
           count_if(s.is_fraud = 0 AND s.fraud_probability >= th.threshold) AS fp,
           count_if(s.is_fraud = 1 AND s.fraud_probability < th.threshold) AS fn,
           count_if(s.is_fraud = 0 AND s.fraud_probability < th.threshold) AS tn
    FROM (SELECT DISTINCT model_version FROM scored) v CROSS JOIN th
    LEFT JOIN scored s ON s.model_version = v.model_version
    GROUP BY v.model_version, th.threshold
)
SELECT model_version, threshold,
       coalesce(tp / nullif(tp + fp, 0), 0)::DOUBLE AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0)::DOUBLE AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)::DOUBLE AS f1_score,
       coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0)::DOUBLE AS accuracy,
       tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       coalesce(fp / nullif(fp + tn, 0), 0)::DOUBLE AS false_positive_rate
FROM c
