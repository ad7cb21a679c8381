-- Per topic and partition, records landed more than once.
WITH r AS (SELECT topic, "partition", "offset", count(*) AS n FROM payment_messages GROUP BY 1, 2, 3)
SELECT topic, "partition", count(*) AS records, sum(n)::BIGINT AS "rows",
       (sum(n) - count(*))::BIGINT AS duplicate_rows,
       min(CASE WHEN n > 1 THEN "offset" END) AS min_offset,
       max(CASE WHEN n > 1 THEN "offset" END) AS max_offset
FROM r GROUP BY topic, "partition" HAVING max(n) > 1
