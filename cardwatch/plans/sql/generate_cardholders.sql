-- Synthetic cardholders for the cardholder ids; draws are md5("42:<salt>:<id>") / 2^32.
WITH ids AS (SELECT DISTINCT customer_id FROM cardholders WHERE customer_id IS NOT NULL),
d AS (
    SELECT customer_id,
        ('0x' || substr(md5('42:age:' || customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_age,
        ('0x' || substr(md5('42:home:' || customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_home,
        ('0x' || substr(md5('42:limit:' || customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_limit,
        ('0x' || substr(md5('42:risk_bonus:' || customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_bonus,
        ('0x' || substr(md5('42:risk_noise:' || customer_id), 1, 8))::BIGINT / 4294967296.0 AS u_noise
    FROM ids
), city_list AS (
    SELECT * FROM (VALUES (0, 'Boston', 42.3601, -71.0589, 0), (1, 'New York', 40.7128, -74.0060, 1),
        (2, 'Chicago', 41.8781, -87.6298, 1), (3, 'San Francisco', 37.7749, -122.4194, 1),
        (4, 'Los Angeles', 34.0522, -118.2437, 1), (5, 'Houston', 29.7604, -95.3698, 0),
        (6, 'Seattle', 47.6062, -122.3321, 0), (7, 'Miami', 25.7617, -80.1918, 0))
        t(i, city, lat, lon, high_risk)
), g AS (
    SELECT d.customer_id, (18 + floor(u_age * 58))::INTEGER AS customer_age, c.city, c.lat::DOUBLE AS lat,
           c.lon::DOUBLE AS lon, c.high_risk,
           ([500, 1000, 2500, 5000])[floor(u_limit * 4)::INTEGER + 1]::INTEGER AS lim,
           u_bonus, u_noise
    FROM d JOIN city_list c ON c.i = floor(d.u_home * 8)
)
SELECT customer_id, customer_age, city AS customer_home_city, lat AS home_lat, lon AS home_lon,
       lim AS customer_monthly_limit,
       least(10, CASE WHEN customer_age < 25 THEN 2 WHEN customer_age > 60 THEN 1 ELSE 0 END
                 + CASE WHEN lim >= 5000 THEN 3 WHEN lim >= 2500 THEN 2 ELSE 1 END
                 + CASE WHEN high_risk = 1 THEN 2 ELSE 1 END
                 + CASE WHEN u_bonus < 0.30 THEN 2 ELSE 0 END
                 + floor(u_noise * 3))::INTEGER AS risk_score
FROM g
