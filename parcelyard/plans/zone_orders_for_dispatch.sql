-- Orders whose customer's zip has a zone.
WITH zips AS (
    SELECT DISTINCT lpad(regexp_replace(trim(zip_code_prefix), '\.0$', ''), 5, '0') AS zip, zone_id FROM zip_zones WHERE trim(zip_code_prefix) <> ''
), people AS (
    SELECT DISTINCT customer_id, lpad(regexp_replace(trim(customer_zip_code_prefix), '\.0$', ''), 5, '0') AS zip FROM customers WHERE trim(customer_zip_code_prefix) <> ''
)
SELECT o.order_id, o.customer_id, z.zone_id, k.dominant_state AS state
FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o JOIN people USING (customer_id) JOIN zips z USING (zip) LEFT JOIN zones k ON k.zone_id = z.zone_id
