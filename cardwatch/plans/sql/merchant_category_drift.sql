-- Daily merchant-category shares of transactions and flagged fraud against the previous 30 days.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
WITH daily AS (
    SELECT "timestamp"::DATE AS event_date, merchant_category, count(*) AS transactions,
           count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged
    FROM investigation_view GROUP BY 1, 2
), days AS (
    SELECT event_date, sum(transactions) AS day_n, sum(flagged) AS day_f FROM daily GROUP BY 1
), back AS (
    SELECT d.event_date, sum(p.day_n) AS back_n, sum(p.day_f) AS back_f
    FROM days d LEFT JOIN days p
      ON p.event_date >= d.event_date - 30 AND p.event_date < d.event_date
    GROUP BY 1
), cat AS (
    SELECT d.event_date, d.merchant_category, sum(p.transactions) AS cat_n, sum(p.flagged) AS cat_f
    FROM daily d LEFT JOIN daily p
      ON p.merchant_category IS NOT DISTINCT FROM d.merchant_category
     AND p.event_date >= d.event_date - 30 AND p.event_date < d.event_date
    GROUP BY 1, 2
)
SELECT d.event_date, d.merchant_category, d.transactions, d.flagged,
       coalesce(d.transactions / nullif(y.day_n, 0), 0)::DOUBLE AS share,
       coalesce(d.flagged / nullif(y.day_f, 0), 0)::DOUBLE AS flagged_share,
       CASE WHEN b.back_n > 0 THEN coalesce(c.cat_n, 0) / b.back_n END::DOUBLE AS trailing_share,
       CASE WHEN b.back_f > 0 THEN coalesce(c.cat_f, 0) / b.back_f END::DOUBLE AS trailing_flagged_share,
       (coalesce(d.flagged / nullif(y.day_f, 0), 0)
        - CASE WHEN b.back_f > 0 THEN coalesce(c.cat_f, 0) / b.back_f END)::DOUBLE AS flagged_share_drift
FROM daily d JOIN days y USING (event_date) JOIN back b USING (event_date)
JOIN cat c ON c.event_date = d.event_date
          AND c.merchant_category IS NOT DISTINCT FROM d.merchant_category
