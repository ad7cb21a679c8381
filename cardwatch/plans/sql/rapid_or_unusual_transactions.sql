-- Transactions within 5 minutes of the previous one or over 3x the trailing 24h mean.
-- needs: clean_transactions, serving_features
SELECT transaction_id, customer_id, "timestamp", amount, time_diff_from_last_txn,
       customer_avg_amount_24h, is_rapid_txn, is_unusual_spending
FROM serving_features WHERE is_rapid_txn = 1 OR is_unusual_spending = 1
