-- Current triage status per transaction from the update log (exact repeats once).
WITH d AS (SELECT DISTINCT * FROM triage_updates),
v AS (
    SELECT transaction_id, analyst, updated_at,
           replace(lower(trim(status, ' ')), ' ', '_') AS status
    FROM d
), valid AS (
    SELECT *, CASE status WHEN 'new' THEN 1 WHEN 'under_review' THEN 2
                          WHEN 'escalated' THEN 3 WHEN 'resolved' THEN 4 END AS progress
    FROM v WHERE status IN ('new', 'under_review', 'resolved', 'escalated')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id
                                 ORDER BY updated_at DESC, progress DESC, analyst) AS rn,
           count(*) OVER (PARTITION BY transaction_id) AS updates,
           min(updated_at) OVER (PARTITION BY transaction_id) AS first_update
    FROM valid
)
SELECT transaction_id, status, updated_at, analyst, updates, first_update
FROM ranked WHERE rn = 1
