WITH
dailyc AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS order_count
  FROM shop_orders GROUP BY 1)
SELECT order_date, order_count FROM dailyc
