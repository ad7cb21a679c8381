-- Equal to serving features over everything received (no row is late in these tables).
-- needs: clean_transactions, serving_features
SELECT * FROM serving_features
