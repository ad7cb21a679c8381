-- Spend and flagged fraud in high-risk cities, by cardholders at home or away.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
SELECT c.city,
       CASE WHEN lower(trim(v.customer_home_city, ' ')) = lower(trim(c.city, ' ')) THEN 'home'
            WHEN v.customer_home_city IS NOT NULL THEN 'away' ELSE 'unknown' END AS home_status,
       count(*) AS transactions, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count_if(coalesce(is_fraud_predicted, 0) = 1) AS flagged, count(DISTINCT customer_id) AS customers
FROM investigation_view v
JOIN cities c ON lower(trim(v.transaction_city, ' ')) = lower(trim(c.city, ' '))
WHERE c.high_risk = 1
GROUP BY 1, 2
