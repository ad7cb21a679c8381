-- Every landed record's key and value as UTF-8 text, duplicates kept.
SELECT CASE WHEN "key" IS NOT NULL THEN decode("key") END AS "key",
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value
FROM payment_messages
