-- People by how their first order went, and how many bought again within 180 days of its delivery.
WITH owned AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.* FROM shop_orders o JOIN customers c USING (customer_id)
), firsts AS (
    SELECT * FROM owned QUALIFY row_number() OVER (PARTITION BY person ORDER BY order_purchase_timestamp, order_id) = 1
), followed AS (
    SELECT * FROM firsts WHERE order_delivered_customer_date + INTERVAL 180 DAY <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
), judged AS (
    SELECT order_delivered_customer_date > order_estimated_delivery_date AS first_order_late,
           EXISTS (SELECT 1 FROM owned o WHERE o.person = f.person AND o.order_id <> f.order_id AND o.order_purchase_timestamp > f.order_delivered_customer_date
                   AND o.order_purchase_timestamp <= f.order_delivered_customer_date + INTERVAL 180 DAY) AS returned
    FROM followed f
)
SELECT first_order_late, count(*) AS customers, count(*) FILTER (returned) AS returning_customers, count(*) FILTER (returned) / count(*) AS return_rate
FROM judged GROUP BY first_order_late
