-- Per week and model input, the largest difference of the shares of live and fitted rows up to any value.
-- needs: clean_transactions, serving_features, model_input_matrix, training_features_trailing
WITH fitted AS (
    SELECT * FROM (SELECT *, row_number() OVER (ORDER BY "timestamp", transaction_id) AS place, count(*) OVER () AS n
                   FROM training_features_trailing)
    WHERE place <= n - round(n * 0.2)
),
live_values AS (
    UNPIVOT (SELECT date_trunc('week', c."timestamp")::DATE AS week_start,
                    COLUMNS(m.* EXCLUDE (transaction_id))::DOUBLE
             FROM model_input_matrix m JOIN clean_transactions c ON m.transaction_id = c.transaction_id)
    ON COLUMNS(* EXCLUDE (week_start)) INTO NAME feature VALUE x
),
fitted_values AS (
    SELECT feature, x FROM (
        UNPIVOT (SELECT coalesce(COLUMNS(* EXCLUDE (transaction_id, "timestamp", customer_id, merchant_category,
                                                    device_type, transaction_city, customer_home_city))::DOUBLE, 0)
                 FROM fitted) ON COLUMNS(*) INTO NAME feature VALUE x)
    WHERE feature IN (SELECT feature FROM live_values)
),
points AS (
    SELECT * FROM (SELECT feature, x FROM live_values UNION SELECT feature, x FROM fitted_values)
    CROSS JOIN (SELECT DISTINCT week_start FROM live_values)
),
live_levels AS (SELECT week_start, feature, x, count(*) AS n FROM live_values GROUP BY ALL),
fitted_levels AS (SELECT feature, x, count(*) AS n FROM fitted_values GROUP BY ALL),
live_totals AS (SELECT week_start, feature, count(*) AS n, avg(x) AS mean FROM live_values GROUP BY ALL),
fitted_totals AS (SELECT feature, count(*) AS n, avg(x) AS mean FROM fitted_values GROUP BY ALL),
shares AS (
    SELECT p.week_start, p.feature, sum(coalesce(l.n, 0)) OVER w AS live, sum(coalesce(f.n, 0)) OVER w AS fitted
    FROM points p
    LEFT JOIN live_levels l ON p.week_start = l.week_start AND p.feature = l.feature AND p.x = l.x
    LEFT JOIN fitted_levels f ON p.feature = f.feature AND p.x = f.x
    WINDOW w AS (PARTITION BY p.week_start, p.feature ORDER BY p.x)
)
SELECT s.week_start, s.feature, any_value(lt.n) AS "rows", any_value(lt.mean) AS live_mean,
       any_value(ft.mean) AS training_mean, max(abs(s.live / lt.n - s.fitted / ft.n)) AS drift
FROM shares s
JOIN live_totals lt ON s.week_start = lt.week_start AND s.feature = lt.feature
JOIN fitted_totals ft ON s.feature = ft.feature
GROUP BY s.week_start, s.feature
