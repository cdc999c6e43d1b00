-- Great-circle distances between the located stops of each driver's day.
WITH points AS (
    SELECT lpad(regexp_replace(trim(geolocation_zip_code_prefix), '\.0$', ''), 5, '0') AS zip, geolocation_lat AS lat, geolocation_lng AS lng
    FROM geolocation WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30 AND trim(geolocation_zip_code_prefix) <> ''
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY lat, lng) = 1
), people AS (
    SELECT DISTINCT customer_id, lpad(regexp_replace(trim(customer_zip_code_prefix), '\.0$', ''), 5, '0') AS zip FROM customers WHERE trim(customer_zip_code_prefix) <> ''
), stops AS (
    SELECT a.driver_id, CAST(a.attempt_timestamp AS DATE) AS work_date, a.attempt_timestamp, a.attempt_id, p.lat, p.lng
    FROM (SELECT DISTINCT * FROM delivery_attempts WHERE driver_id IS NOT NULL) a
    LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o USING (order_id) LEFT JOIN people USING (customer_id) LEFT JOIN points p USING (zip)
), ways AS (
    SELECT driver_id, work_date, lat, lng, lag(lat) OVER w AS lat0, lag(lng) OVER w AS lng0
    FROM stops WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY driver_id, work_date ORDER BY attempt_timestamp, attempt_id)
), driven AS (
    SELECT driver_id, work_date, count(*) AS located_stops,
           coalesce(sum(2 * 6371.0 * asin(sqrt(pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2)))), 0) AS distance_km
    FROM ways GROUP BY driver_id, work_date
)
SELECT driver_id, work_date, count(*) AS stops, coalesce(any_value(located_stops), 0) AS located_stops, any_value(distance_km) AS distance_km
FROM stops LEFT JOIN driven USING (driver_id, work_date) GROUP BY driver_id, work_date
