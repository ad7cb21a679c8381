-- Per date and place, customers with a flagged transaction on one of the next 14 dates.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
WITH days AS (
    SELECT customer_id, "timestamp"::DATE AS event_date, coalesce(is_fraud_predicted, 0) = 1 AS flagged,
           lower(transaction_city) AS transaction_city, lower(merchant_category) AS merchant_category
    FROM investigation_view
), visits AS (
    SELECT DISTINCT customer_id, event_date, transaction_city, merchant_category,
           EXISTS (SELECT 1 FROM days f WHERE f.flagged AND f.customer_id = d.customer_id
                   AND f.event_date > d.event_date AND f.event_date <= d.event_date + 14) AS hit
    FROM days d WHERE NOT flagged
), everyone AS (
    SELECT event_date, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (hit) AS hits
    FROM visits GROUP BY event_date
), places AS (
    SELECT event_date, transaction_city, merchant_category, count(*) AS customers, count_if(hit) AS hit_customers
    FROM visits WHERE transaction_city IS NOT NULL AND merchant_category IS NOT NULL GROUP BY ALL
)
SELECT p.event_date, transaction_city, merchant_category, p.customers, hit_customers::BIGINT AS hit_customers,
       p.customers * hits / e.customers AS expected_hits,
       hit_customers / nullif(p.customers * hits / e.customers, 0) AS lift
FROM places p JOIN everyone e ON p.event_date = e.event_date
