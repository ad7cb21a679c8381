-- Transaction ids delivered more than once as valid payloads.
-- needs: _valid_payloads, clean_transactions
WITH v AS (SELECT * FROM _valid_payloads WHERE outcome = 'valid'),
per_id AS (
    SELECT transaction_id, count(*) AS copies,
           count(DISTINCT (("timestamp", customer_id, amount, merchant_category, device_type,
                            transaction_city, latitude, longitude))) AS distinct_versions,
           min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM v GROUP BY transaction_id HAVING count(*) >= 2
)
SELECT p.transaction_id, p.copies, p.distinct_versions, p.first_ts, p.last_ts,
       c.amount AS kept_amount
FROM per_id p LEFT JOIN clean_transactions c ON c.transaction_id = p.transaction_id
