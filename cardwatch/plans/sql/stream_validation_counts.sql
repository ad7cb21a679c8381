-- Records per validation outcome per UTC hour of append time.
-- needs: _valid_payloads
SELECT date_trunc('hour', appended_at) AS window_start, outcome, count(*) AS records
FROM _valid_payloads GROUP BY 1, 2
