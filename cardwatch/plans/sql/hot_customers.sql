-- The 20 customers with most clean transactions, boundary ties included.
-- needs: clean_transactions
WITH c AS (SELECT customer_id, count(*) AS transactions FROM clean_transactions GROUP BY 1),
r AS (SELECT *, (rank() OVER (ORDER BY transactions DESC))::INTEGER AS "rank",
             transactions / sum(transactions) OVER () AS share FROM c)
SELECT customer_id, transactions, share::DOUBLE AS share, "rank" FROM r WHERE "rank" <= 20
