-- Clean transactions: the latest valid, trimmed copy of each transaction id.
-- DuckDB SQL over the table payment_messages; session time zone UTC.
WITH raw AS (
    SELECT CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM payment_messages
), obj AS (
    SELECT txt FROM raw
    WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
), fields AS (
    SELECT
        json_extract_string(txt, '$.transaction_id') AS transaction_id,
        json_extract_string(txt, '$.timestamp') AS ts_text,
        json_extract_string(txt, '$.customer_id') AS customer_id,
        CASE WHEN json_type(txt, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(txt, '$.amount')::DOUBLE END AS amount,
        json_extract_string(txt, '$.merchant_category') AS merchant_category,
        json_extract_string(txt, '$.device_type') AS device_type,
        json_extract_string(txt, '$.transaction_city') AS transaction_city,
        CASE WHEN json_type(txt, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(txt, '$.latitude')::DOUBLE END AS latitude,
        CASE WHEN json_type(txt, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(txt, '$.longitude')::DOUBLE END AS longitude
    FROM obj
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)) END AS ts
    FROM fields
), valid AS (
    SELECT trim(transaction_id, ' ') AS transaction_id, ts AS "timestamp", customer_id, amount,
           trim(merchant_category, ' ') AS merchant_category, trim(device_type, ' ') AS device_type,
           trim(transaction_city, ' ') AS transaction_city, latitude, longitude
    FROM typed
    WHERE transaction_id IS NOT NULL AND ts IS NOT NULL AND customer_id IS NOT NULL
      AND amount > 0 AND isfinite(amount)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY "timestamp" DESC, amount DESC, customer_id ASC NULLS FIRST,
                 merchant_category ASC NULLS FIRST, device_type ASC NULLS FIRST,
                 transaction_city ASC NULLS FIRST, latitude ASC NULLS FIRST,
                 longitude ASC NULLS FIRST) AS rn
    FROM valid
)
SELECT transaction_id, "timestamp", customer_id, amount, merchant_category, device_type,
       transaction_city, latitude, longitude
FROM ranked WHERE rn = 1
