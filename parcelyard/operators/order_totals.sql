WITH
totals AS (
  SELECT order_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price,
         CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_freight,
         count(*) AS item_count
  FROM (SELECT DISTINCT * FROM order_items) i GROUP BY order_id)
SELECT order_id, total_price, total_freight, item_count FROM totals
