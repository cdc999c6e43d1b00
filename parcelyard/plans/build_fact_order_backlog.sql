-- Every order judged on every day of the calendar on which it is open.
WITH zips AS (
    SELECT DISTINCT lpad(regexp_replace(trim(zip_code_prefix), '\.0$', ''), 5, '0') AS zip, zone_id FROM zip_zones WHERE trim(zip_code_prefix) <> ''
), people AS (
    SELECT DISTINCT customer_id, lpad(regexp_replace(trim(customer_zip_code_prefix), '\.0$', ''), 5, '0') AS zip FROM customers WHERE trim(customer_zip_code_prefix) <> ''
), known AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE order_delivered_customer_date IS NOT NULL OR order_status NOT IN ('delivered', 'canceled', 'unavailable')
), days AS (
    SELECT CAST(d AS DATE) AS backlog_date, d + INTERVAL 1 DAY AS midnight FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY) t(d)
), judged AS (
    SELECT backlog_date, zone_id, coalesce(order_delivered_carrier_date < midnight, false) AS handed,
           coalesce(order_approved_at < midnight, false) AS approved, coalesce(order_estimated_delivery_date < midnight, false) AS overdue
    FROM known JOIN days ON order_purchase_timestamp < midnight AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= midnight)
    LEFT JOIN people USING (customer_id) LEFT JOIN zips USING (zip)
)
SELECT backlog_date, zone_id, count(*) AS open_orders, count(*) FILTER (NOT handed AND NOT approved) AS awaiting_approval,
       count(*) FILTER (NOT handed AND approved) AS awaiting_handover, count(*) FILTER (handed) AS in_transit, count(*) FILTER (overdue) AS overdue_orders
FROM judged GROUP BY backlog_date, zone_id
