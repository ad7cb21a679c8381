-- Each customer's flagged transactions, cut into cases where more than 24 hours pass without one.
-- needs: clean_transactions, serving_features, current_triage_status, investigation_view
WITH gaps AS (
    SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 24 HOURS THEN 0 ELSE 1 END AS begins
    FROM investigation_view WHERE is_fraud_predicted = 1
    WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp", transaction_id)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY "timestamp", transaction_id
                                ROWS UNBOUNDED PRECEDING) AS case_number FROM gaps
)
SELECT customer_id, min("timestamp") AS case_start, max("timestamp") AS case_end, count(*) AS flagged,
       sum(amount::DECIMAL(18, 2))::DOUBLE AS flagged_amount, max(fraud_probability) AS max_probability,
       count(DISTINCT transaction_city) AS cities, count_if(triage_status <> 'resolved') AS unresolved
FROM numbered GROUP BY customer_id, case_number
