-- Transactions, amount and distinct customers by UTC weekday (Sunday 1) and hour.
-- needs: clean_transactions
SELECT (dayofweek("timestamp") + 1)::INTEGER AS weekday, hour("timestamp")::INTEGER AS hour,
       count(*) AS transactions, sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount,
       count(DISTINCT customer_id) AS distinct_customers
FROM clean_transactions GROUP BY 1, 2
