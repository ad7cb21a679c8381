-- With the whole log as one increment: serving features with batch id 0.
-- needs: clean_transactions, serving_features
SELECT *, 0::BIGINT AS batch_id FROM serving_features
