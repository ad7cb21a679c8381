-- Backlog per current status and analyst, plus a per-status row with analyst null.
-- needs: current_triage_status
SELECT status, analyst, count(*) AS transactions, min(updated_at) AS oldest_update,
       max(updated_at) AS newest_update, sum(updates) AS total_updates
FROM current_triage_status GROUP BY ROLLUP (status, analyst)
HAVING status IS NOT NULL
