WITH
dailyc AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS order_count
  FROM shop_orders GROUP BY 1)
SELECT order_date, order_count,
  CASE WHEN count(*) OVER w = 7 THEN avg(order_count) OVER w END AS centered_mean_7
FROM dailyc WINDOW w AS (ORDER BY order_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
