-- Orders, failures and punctuality per driver and month.
WITH attempts AS (
    SELECT DISTINCT * FROM delivery_attempts WHERE driver_id IS NOT NULL
), counted AS (
    SELECT driver_id, strftime(attempt_timestamp, '%Y-%m') AS attempt_month, count(DISTINCT order_id) AS orders_handled,
           count(DISTINCT order_id) FILTER (attempt_status = 'success') AS orders_delivered, count(*) FILTER (attempt_status = 'failed') AS failed_attempts
    FROM attempts GROUP BY ALL
), delivered AS (
    SELECT DISTINCT driver_id, strftime(attempt_timestamp, '%Y-%m') AS attempt_month, order_id FROM attempts WHERE attempt_status = 'success'
), timed AS (
    SELECT driver_id, attempt_month,
           count(*) FILTER (order_delivered_customer_date <= order_estimated_delivery_date) / nullif(count(order_delivered_customer_date), 0) AS on_time_rate,
           avg((epoch(order_delivered_customer_date) - epoch(order_delivered_carrier_date)) / 86400.0) AS avg_delivery_days
    FROM delivered JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id) GROUP BY ALL
)
SELECT driver_id, attempt_month, orders_handled, orders_delivered, failed_attempts, on_time_rate, avg_delivery_days
FROM counted LEFT JOIN timed USING (driver_id, attempt_month)
