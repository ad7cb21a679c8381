-- Hourly scores, null scores, flags and mean probability per version; exact repeats once.
WITH d AS (SELECT DISTINCT ON (transaction_id, model_version, scored_at) * FROM model_scores)
SELECT model_version, date_trunc('hour', scored_at) AS window_start, count(*) AS scores,
       count(*) - count(fraud_probability) AS null_scores,
       count_if(coalesce(fraud_probability >= threshold_used, false)) AS flagged,
       avg(fraud_probability) AS mean_probability
FROM d GROUP BY 1, 2
