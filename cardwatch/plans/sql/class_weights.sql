-- Balanced and negatives/positives ratio class weights over labelled payments.
WITH c AS (SELECT is_fraud, count(*) AS "rows" FROM labelled_payments GROUP BY is_fraud)
SELECT is_fraud, "rows",
       ((SELECT sum("rows") FROM c) / (2.0 * "rows"))::DOUBLE AS balanced_weight,
       CASE WHEN is_fraud = 0 THEN 1.0
            ELSE (SELECT sum("rows") FROM c WHERE is_fraud = 0)::DOUBLE / "rows" END AS ratio_weight
FROM c
