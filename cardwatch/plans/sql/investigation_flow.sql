-- Moves between triage statuses, with the median and 90th percentile of the hours before each move.
WITH steps AS (
    SELECT DISTINCT transaction_id, updated_at, replace(lower(trim(status, ' ')), ' ', '_') AS status
    FROM triage_updates
), valid AS (
    SELECT *, list_position(['new', 'under_review', 'escalated', 'resolved'], status) AS progress
    FROM steps WHERE status IN ('new', 'under_review', 'escalated', 'resolved')
), begun AS (
    SELECT * FROM valid
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY transaction_id ORDER BY updated_at, progress)
), stays AS (
    SELECT transaction_id, status, lead(status) OVER w AS next_status,
           (epoch_us(lead(updated_at) OVER w) - epoch_us(updated_at)) / 3600000000 AS hours
    FROM begun WINDOW w AS (PARTITION BY transaction_id ORDER BY updated_at, progress)
)
SELECT status, next_status, count(*) AS stays, count(DISTINCT transaction_id) AS transactions,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM stays GROUP BY status, next_status
