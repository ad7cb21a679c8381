-- The first valid copy of each transaction id in arrival order (append time, partition, offset).
-- needs: _valid_payloads
SELECT transaction_id, "timestamp", customer_id, amount, merchant_category, device_type,
       transaction_city, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY appended_at, "partition", "offset") AS rn
    FROM _valid_payloads WHERE outcome = 'valid')
WHERE rn = 1
