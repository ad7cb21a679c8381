-- Delay from event time to append time per event day, each landed record once.
-- needs: _valid_payloads
WITH v AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM _valid_payloads WHERE outcome = 'valid'
), l AS (
    SELECT "timestamp"::DATE AS event_date,
           (epoch_us(appended_at) - epoch_us("timestamp")) / 1000000.0 AS lag
    FROM v
)
SELECT event_date, count(*) AS records, max(lag)::DOUBLE AS max_lag_seconds,
       count_if(lag > 3600) AS late_1h, count_if(lag > 86400) AS late_1d,
       count_if(lag < 0) AS early
FROM l GROUP BY event_date
