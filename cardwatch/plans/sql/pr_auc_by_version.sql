-- Area under the precision-recall curve per model version (trapezoids over recall).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.transaction_id, l.model_version, l.fraud_probability, l.threshold_used, p.is_fraud
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), levels AS (
    SELECT model_version, fraud_probability AS s, count_if(is_fraud = 1) AS pos,
           count_if(is_fraud = 0) AS neg
    FROM scored GROUP BY model_version, fraud_probability
), cum AS (
    SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
           sum(pos) OVER (PARTITION BY model_version) AS p_all
    FROM levels
    WINDOW w AS (PARTITION BY model_version ORDER BY s DESC ROWS UNBOUNDED PRECEDING)
), pts AS (
    SELECT *, tp / (tp + fp) AS prec,
           lag(tp / (tp + fp)) OVER (PARTITION BY model_version ORDER BY s DESC) AS prev_prec,
           coalesce(lag(tp) OVER (PARTITION BY model_version ORDER BY s DESC), 0) AS prev_tp
    FROM cum
)
SELECT model_version,
       CASE WHEN max(p_all) > 0 THEN
           sum((tp - prev_tp) / p_all * (prec + coalesce(prev_prec, prec)) / 2)::DOUBLE END AS pr_auc
FROM pts GROUP BY model_version
