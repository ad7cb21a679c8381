-- 10,000 draws, each the cardholder at a hashed position of the id-ordered cardholder list.
WITH numbered AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS idx FROM cardholders
), m AS (SELECT count(*) AS n FROM cardholders),
draws AS (
    SELECT range AS draw_id,
           floor(('0x' || substr(md5('42:customer:' || range::VARCHAR), 1, 8))::BIGINT
                 / 4294967296.0 * (SELECT n FROM m))::BIGINT + 1 AS idx
    FROM range(10000)
)
SELECT d.draw_id, n.customer_id FROM draws d JOIN numbered n USING (idx)
