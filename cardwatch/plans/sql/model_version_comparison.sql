-- Ranking quality and F1 at the deployed and recommended thresholds per version.
-- needs: classification_metrics_by_version, roc_auc_by_version, pr_auc_by_version, threshold_sweep_by_version, select_threshold_by_version
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), scored AS (
    SELECT l.* FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), deployed AS (
    SELECT model_version, threshold_used AS deployed_threshold FROM (
        SELECT model_version, threshold_used,
               row_number() OVER (PARTITION BY model_version ORDER BY count(*) DESC,
                                  threshold_used) AS r
        FROM scored GROUP BY model_version, threshold_used) WHERE r = 1
)
SELECT c.model_version, c."rows", r.roc_auc, p.pr_auc, d.deployed_threshold,
       c.f1_score AS f1_at_deployed, s.threshold AS recommended_threshold,
       s.f1_score AS f1_at_recommended
FROM classification_metrics_by_version c
LEFT JOIN roc_auc_by_version r USING (model_version)
LEFT JOIN pr_auc_by_version p USING (model_version)
LEFT JOIN deployed d USING (model_version)
LEFT JOIN select_threshold_by_version s USING (model_version)
