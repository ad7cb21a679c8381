-- Fraud found per model version when only so many transactions a day are checked, best scores first.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id, model_version
                                     ORDER BY scored_at DESC) AS rn
        FROM model_scores WHERE fraud_probability IS NOT NULL) WHERE rn = 1
), placed AS (
    SELECT l.model_version, p.is_fraud = 1 AS fraud, p.amount::DECIMAL(18, 2) AS amount,
           row_number() OVER (PARTITION BY l.model_version, p."timestamp"::TIMESTAMP::DATE
                              ORDER BY l.fraud_probability DESC, p.amount DESC, p.transaction_id) AS place
    FROM latest l JOIN labelled_payments p ON l.transaction_id = p.transaction_id
), totals AS (
    SELECT model_version, count_if(fraud) AS frauds, sum(amount) FILTER (fraud) AS lost FROM placed GROUP BY 1
), caught AS (
    SELECT model_version, capacity, count(*) AS checked, count_if(fraud) AS frauds_caught,
           coalesce(sum(amount) FILTER (fraud), 0)::DOUBLE AS amount_caught
    FROM placed JOIN (SELECT unnest([5, 10, 20, 50, 100, 200]) AS capacity) ON place <= capacity GROUP BY ALL
)
SELECT model_version, capacity, checked, frauds_caught, frauds_caught / checked AS "precision",
       coalesce(frauds_caught / nullif(frauds, 0), 0) AS fraud_share, amount_caught,
       coalesce(amount_caught / nullif(lost, 0)::DOUBLE, 0) AS amount_share
FROM caught JOIN totals USING (model_version)
