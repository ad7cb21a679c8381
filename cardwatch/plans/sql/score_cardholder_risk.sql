-- Rule-based risk of existing cardholders; high-risk home cities matched trimmed, ignoring case.
WITH risky AS (SELECT DISTINCT lower(trim(city, ' ')) AS k FROM cities WHERE high_risk = 1),
d AS (
    SELECT h.*, r.k IS NOT NULL AS hr,
        ('0x' || substr(md5('42:risk_bonus:' || h.customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_bonus,
        ('0x' || substr(md5('42:risk_noise:' || h.customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_noise
    FROM cardholders h LEFT JOIN risky r ON lower(trim(h.customer_home_city, ' ')) = r.k
)
SELECT customer_id,
       least(10, CASE WHEN customer_age < 25 THEN 2 WHEN customer_age > 60 THEN 1 ELSE 0 END
                 + CASE WHEN customer_monthly_limit >= 5000 THEN 3
                        WHEN customer_monthly_limit >= 2500 THEN 2 ELSE 1 END
                 + CASE WHEN hr THEN 2 ELSE 1 END
                 + CASE WHEN u_bonus < 0.30 THEN 2 ELSE 0 END
                 + floor(u_noise * 3))::INTEGER AS risk_score
FROM d
