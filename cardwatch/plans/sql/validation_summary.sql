-- Records per validation outcome, plus valid copies superseded and distinct ids kept.
-- needs: _valid_payloads
WITH o AS (SELECT outcome, count(*) AS records FROM _valid_payloads GROUP BY outcome),
k AS (SELECT count(DISTINCT transaction_id) AS kept, count(*) AS valid
      FROM _valid_payloads WHERE outcome = 'valid')
SELECT outcome, records FROM o
UNION ALL SELECT 'superseded', valid - kept FROM k
UNION ALL SELECT 'kept', kept FROM k
