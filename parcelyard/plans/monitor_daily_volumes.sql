-- Rows per table and day, and the median of the eight same weekdays before.
WITH dated AS (
    SELECT 'shop_orders' AS table_name, CAST(order_purchase_timestamp AS DATE) AS day FROM shop_orders
    UNION ALL SELECT 'delivery_attempts', CAST(attempt_timestamp AS DATE) FROM delivery_attempts
    UNION ALL SELECT 'weather_daily', CAST("date" AS DATE) FROM weather_daily
), counted AS (
    SELECT table_name, day, count(*) AS n FROM dated WHERE day BETWEEN '2016-01-01' AND '2018-12-31' GROUP BY table_name, day
), span AS (
    SELECT table_name, min(day) AS first_day, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM counted GROUP BY table_name
), filled AS (
    SELECT s.table_name, s.first_day, CAST(s.day AS DATE) AS day, coalesce(n, 0) AS row_count FROM span s LEFT JOIN counted c ON c.table_name = s.table_name AND c.day = s.day
), expected AS (
    SELECT f.table_name, f.day, f.row_count, CASE WHEN f.day >= f.first_day + 56 THEN median(p.row_count) END AS expected_rows
    FROM filled f LEFT JOIN filled p ON p.table_name = f.table_name AND p.day < f.day AND f.day - p.day <= 56 AND (f.day - p.day) % 7 = 0
    GROUP BY f.table_name, f.day, f.row_count, f.first_day
)
SELECT table_name, day, row_count, expected_rows,
       CASE WHEN expected_rows IS NULL THEN 'unknown' WHEN 2 * row_count < expected_rows THEN 'low' WHEN row_count > 2 * expected_rows THEN 'high' ELSE 'normal' END AS status
FROM expected
