-- Exact ROC area per model version from average ranks (Mann-Whitney U).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.transaction_id, l.model_version, l.fraud_probability, l.threshold_used, p.is_fraud
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), ranked AS (
    SELECT model_version, is_fraud,
           rank() OVER (PARTITION BY model_version ORDER BY fraud_probability)
           + (count(*) OVER (PARTITION BY model_version, fraud_probability) - 1) / 2.0 AS r
    FROM scored
), agg AS (
    SELECT model_version, count_if(is_fraud = 1) AS p, count_if(is_fraud = 0) AS n,
           sum(CASE WHEN is_fraud = 1 THEN r ELSE 0 END) AS rank_sum
    FROM ranked GROUP BY model_version
)
SELECT model_version, p AS positives, n AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN ((rank_sum - p * (p + 1) / 2.0) / (p * n))::DOUBLE END AS roc_auc
FROM agg
