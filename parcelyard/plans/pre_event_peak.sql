WITH
dailyc AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS order_count
  FROM shop_orders GROUP BY 1)
, sl AS (
  SELECT c.event_name, c.start_date AS target_date, d.order_date, d.order_count
  FROM campaign_ranges c JOIN dailyc d
    ON d.order_date BETWEEN c.start_date - INTERVAL 30 DAY AND c.start_date + INTERVAL 2 DAY),
sm AS (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(order_count) OVER w END AS m
  FROM sl WINDOW w AS (PARTITION BY event_name ORDER BY order_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_name ORDER BY m DESC, order_date) AS rn
  FROM sm WHERE m IS NOT NULL AND order_date BETWEEN target_date - INTERVAL 15 DAY AND target_date - INTERVAL 3 DAY)
SELECT event_name, target_date, order_date AS peak_date, CAST(order_date - target_date AS INTEGER) AS peak_offset_days,
       m AS peak_centered_mean FROM ranked WHERE rn = 1
