-- Synthetic fraud labels for labelled payments from four independent hash draws (seed 42).
WITH d AS (
    SELECT p.transaction_id, p.amount, p.device_type, p.transaction_city, h.customer_monthly_limit,
           h.risk_score, h.customer_home_city,
        ('0x' || substr(md5('42:over_limit:' || p.transaction_id), 1, 8))::BIGINT / 4294967296.0 AS u1,
        ('0x' || substr(md5('42:risky_away:' || p.transaction_id), 1, 8))::BIGINT / 4294967296.0 AS u2,
        ('0x' || substr(md5('42:tablet:' || p.transaction_id), 1, 8))::BIGINT / 4294967296.0 AS u3,
        ('0x' || substr(md5('42:background:' || p.transaction_id), 1, 8))::BIGINT / 4294967296.0 AS u4
    FROM labelled_payments p LEFT JOIN cardholders h ON p.customer_id = h.customer_id
)
SELECT transaction_id,
       CASE WHEN coalesce(amount > customer_monthly_limit * 1.3 AND u1 < 0.5, false)
              OR coalesce(risk_score >= 8 AND transaction_city <> customer_home_city AND u2 < 0.25, false)
              OR coalesce(device_type = 'Tablet' AND u3 < 0.05, false)
              OR u4 < 0.02 THEN 1 ELSE 0 END AS is_fraud
FROM d
