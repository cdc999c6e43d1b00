-- Late orders per purchase month and cause.
WITH late AS (
    SELECT DISTINCT * FROM shop_orders
    WHERE order_purchase_timestamp >= '2017-01-01' AND order_purchase_timestamp < '2018-09-01' AND order_delivered_customer_date > order_estimated_delivery_date
), judged AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
           CASE WHEN order_delivered_carrier_date IS NULL OR hand_over_limit IS NULL THEN 'unknown'
                WHEN order_delivered_carrier_date > hand_over_limit THEN 'seller_handover' ELSE 'last_mile' END AS cause,
           (epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400.0 AS days
    FROM late LEFT JOIN (SELECT order_id, min(shipping_limit_date) AS hand_over_limit FROM order_items GROUP BY order_id) USING (order_id)
)
SELECT order_month, cause, count(*) AS late_orders, count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS share_of_late, avg(days) AS avg_days_late
FROM judged GROUP BY order_month, cause
