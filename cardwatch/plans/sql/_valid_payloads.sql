-- Every landed record with its validation outcome and its parsed, trimmed fields.
WITH raw AS (
    SELECT topic, "partition", "offset", "timestamp" AS appended_at,
           CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
    FROM payment_messages
), obj AS (
    SELECT *, CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_object
    FROM raw
), j AS (
    SELECT *, CASE WHEN is_object THEN txt END AS jtxt FROM obj
), fields AS (
    SELECT topic, "partition", "offset", appended_at, is_object,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.transaction_id') END AS transaction_id,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.timestamp') END AS ts_text,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.customer_id') END AS customer_id,
        CASE WHEN json_type(jtxt, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(jtxt, '$.amount')::DOUBLE END AS amount,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.merchant_category') END AS merchant_category,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.device_type') END AS device_type,
        CASE WHEN is_object THEN json_extract_string(jtxt, '$.transaction_city') END AS transaction_city,
        CASE WHEN json_type(jtxt, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(jtxt, '$.latitude')::DOUBLE END AS latitude,
        CASE WHEN json_type(jtxt, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN json_extract(jtxt, '$.longitude')::DOUBLE END AS longitude
    FROM j
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(ts_text,
            '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN timezone('UTC', try_cast(ts_text AS TIMESTAMPTZ)) END AS ts
    FROM fields
)
SELECT topic, "partition", "offset", appended_at,
       CASE WHEN NOT is_object THEN 'not_json'
            WHEN transaction_id IS NULL THEN 'missing_transaction_id'
            WHEN ts IS NULL THEN 'bad_timestamp'
            WHEN amount IS NULL OR NOT isfinite(amount) OR amount <= 0 THEN 'bad_amount'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            ELSE 'valid' END AS outcome,
       trim(transaction_id, ' ') AS transaction_id, ts AS "timestamp", customer_id, amount,
       trim(merchant_category, ' ') AS merchant_category, trim(device_type, ' ') AS device_type,
       trim(transaction_city, ' ') AS transaction_city, latitude, longitude
FROM typed
