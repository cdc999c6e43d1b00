WITH
orders AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp AS purchase_ts,
         order_approved_at AS approved_ts, order_delivered_carrier_date AS carrier_ts,
         order_delivered_customer_date AS delivered_ts, order_estimated_delivery_date AS estimated_ts
  FROM shop_orders),
cust AS (
  SELECT DISTINCT customer_id, CASE WHEN customer_zip_code_prefix IS NULL OR regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(customer_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS zip FROM customers),
zipmap AS (
  SELECT zip, min(zone_id) AS zone_id
  FROM (SELECT CASE WHEN zip_code_prefix IS NULL OR regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS zip, zone_id FROM zip_zones) m
  WHERE zip IS NOT NULL GROUP BY zip),
totals AS (
  SELECT order_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_price,
         CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_freight,
         count(*) AS item_count
  FROM (SELECT DISTINCT * FROM order_items) i GROUP BY order_id),
wx_raw AS (
  SELECT zone_id, CAST("date" AS DATE) AS weather_date,
         CASE WHEN isnan(temp_avg_c) THEN NULL ELSE temp_avg_c END AS temp_avg_c,
         CASE WHEN isnan(temp_min_c) THEN NULL ELSE temp_min_c END AS temp_min_c,
         CASE WHEN isnan(temp_max_c) THEN NULL ELSE temp_max_c END AS temp_max_c,
         CASE WHEN isnan(precipitation_mm) THEN NULL ELSE precipitation_mm END AS precipitation_mm,
         source, loaded_at
  FROM weather_daily),
wx AS (
  SELECT zone_id, weather_date, temp_avg_c, temp_min_c, temp_max_c, precipitation_mm, source, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, weather_date
          ORDER BY loaded_at DESC, temp_avg_c DESC NULLS LAST, temp_min_c DESC NULLS LAST,
                   temp_max_c DESC NULLS LAST, precipitation_mm DESC NULLS LAST, source DESC) AS rn
        FROM wx_raw) r
  WHERE rn = 1),
pct AS (
  SELECT zone_id, count(*) AS n_observations,
         quantile_cont(temp_avg_c, 0.9) AS temp_p90, quantile_cont(temp_avg_c, 0.95) AS temp_p95,
         quantile_cont(precipitation_mm, 0.9) AS rain_p90, quantile_cont(precipitation_mm, 0.95) AS rain_p95
  FROM wx GROUP BY zone_id),
dimzone AS (
  SELECT md5(concat_ws('-', coalesce(CAST(zone_id AS VARCHAR), '_parcelyard_null_'))) AS zone_key, zone_id, centroid_lat, centroid_lng, point_count, dominant_state,
         dominant_state || '-' || CASE WHEN rk < 10000 THEN lpad(CAST(rk AS VARCHAR), 4, '0')
                                       ELSE CAST(rk AS VARCHAR) END AS zone_label
  FROM (SELECT *, row_number() OVER (PARTITION BY dominant_state ORDER BY zone_id) AS rk FROM zones) z),
dimweather AS (
  SELECT md5(concat_ws('-', coalesce(CAST(w.zone_id AS VARCHAR), '_parcelyard_null_'), coalesce(CAST(w.weather_date AS VARCHAR), '_parcelyard_null_'))) AS weather_key, z.zone_key, CAST(strftime(CAST(w.weather_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         w.zone_id, w.weather_date, w.temp_avg_c, w.temp_max_c, w.temp_min_c, w.precipitation_mm,
         p.n_observations,
         CASE WHEN p.n_observations < 30 THEN 'Unknown'
              WHEN coalesce(w.temp_avg_c >= p.temp_p95, false) OR coalesce(w.precipitation_mm >= p.rain_p95, false) THEN 'High'
              WHEN coalesce(w.temp_avg_c >= p.temp_p90, false) OR coalesce(w.precipitation_mm >= p.rain_p90, false) THEN 'Medium'
              ELSE 'Low' END AS weather_severity_bucket
  FROM wx w LEFT JOIN pct p ON p.zone_id = w.zone_id LEFT JOIN dimzone z ON z.zone_id = w.zone_id),
lc_src AS (
  SELECT o.*, zm.zone_id, false AS is_demo_masked_flag FROM orders o
  LEFT JOIN cust c ON c.customer_id = o.customer_id LEFT JOIN zipmap zm ON zm.zip = c.zip),
lc AS (
  SELECT s.order_id, s.customer_id, s.zone_id, s.order_status, s.purchase_ts, s.approved_ts, s.carrier_ts,
         s.delivered_ts, s.estimated_ts,
         ((epoch_us(s.approved_ts) - epoch_us(s.purchase_ts)) // 1000000) / 3600.0 AS approval_lag_hours,
         ((epoch_us(s.carrier_ts) - epoch_us(s.approved_ts)) // 1000000) / 86400.0 AS carrier_lag_days,
         ((epoch_us(s.delivered_ts) - epoch_us(s.purchase_ts)) // 1000000) / 86400.0 AS total_fulfillment_days,
         ((epoch_us(s.delivered_ts) - epoch_us(s.carrier_ts)) // 1000000) / 86400.0 AS last_mile_delivery_days,
         ((epoch_us(s.delivered_ts) - epoch_us(s.estimated_ts)) // 1000000) / 86400.0 AS estimated_delivery_delay_days,
         CASE WHEN s.carrier_ts IS NULL OR s.delivered_ts IS NULL THEN 'missing_timestamp'
              WHEN s.delivered_ts < s.carrier_ts THEN 'negative_duration'
              WHEN s.delivered_ts = s.carrier_ts THEN 'zero_duration' ELSE 'valid' END AS last_mile_duration_quality,
         CASE WHEN s.delivered_ts IS NULL THEN NULL ELSE s.delivered_ts > s.estimated_ts END AS estimated_delivery_breach_flag,
         s.carrier_ts IS NOT NULL AS is_eligible_flag,
         s.carrier_ts IS NOT NULL AND s.order_status = 'delivered' AND s.delivered_ts IS NOT NULL AS is_successful_flag,
         s.carrier_ts IS NOT NULL AND s.order_status NOT IN ('delivered', 'canceled', 'unavailable') AS is_unresolved_outcome_flag,
         t.total_price, t.total_freight, t.item_count, dw.weather_severity_bucket AS delivery_severity,
         s.is_demo_masked_flag
  FROM lc_src s LEFT JOIN totals t ON t.order_id = s.order_id
  LEFT JOIN dimweather dw ON dw.zone_id = s.zone_id AND dw.weather_date = CAST(s.delivered_ts AS DATE)),
fact AS (
  SELECT l.order_id, l.customer_id, z.zone_key AS customer_zone_key,
         CASE WHEN CAST(l.purchase_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(l.purchase_ts AS DATE), '%Y%m%d') AS INTEGER) END AS purchase_date_key, CASE WHEN CAST(l.approved_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(l.approved_ts AS DATE), '%Y%m%d') AS INTEGER) END AS approved_date_key,
         CASE WHEN CAST(l.carrier_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(l.carrier_ts AS DATE), '%Y%m%d') AS INTEGER) END AS carrier_date_key, CASE WHEN CAST(l.delivered_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(l.delivered_ts AS DATE), '%Y%m%d') AS INTEGER) END AS delivered_date_key,
         CASE WHEN CAST(l.estimated_ts AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(l.estimated_ts AS DATE), '%Y%m%d') AS INTEGER) END AS estimated_delivery_date_key,
         CASE WHEN l.delivery_severity IS NOT NULL THEN md5(concat_ws('-', coalesce(CAST(l.zone_id AS VARCHAR), '_parcelyard_null_'), coalesce(CAST(CAST(l.delivered_ts AS DATE) AS VARCHAR), '_parcelyard_null_'))) END AS delivery_weather_key,
         l.order_status, l.is_demo_masked_flag, l.approval_lag_hours, l.carrier_lag_days, l.total_fulfillment_days,
         l.last_mile_delivery_days, l.estimated_delivery_delay_days, l.last_mile_duration_quality,
         l.estimated_delivery_breach_flag, l.is_eligible_flag, l.is_successful_flag, l.is_unresolved_outcome_flag,
         l.total_price, l.total_freight, l.item_count
  FROM lc l LEFT JOIN dimzone z ON z.zone_id = l.zone_id)
SELECT z.dominant_state, CAST(year(d) AS INTEGER) AS "year", CAST(quarter(d) AS INTEGER) AS quarter,
  count(*) AS total_delivered_orders, count(*) FILTER (WHERE f.estimated_delivery_breach_flag) / count(*) AS estimated_delivery_breach_rate
FROM (SELECT *, strptime(CAST(delivered_date_key AS VARCHAR), '%Y%m%d')::DATE AS d FROM fact
      WHERE delivered_date_key >= 20170101 AND delivered_date_key < 20180901) f
JOIN dimzone z ON z.zone_key = f.customer_zone_key
GROUP BY 1, 2, 3 HAVING count(*) > 100
ORDER BY estimated_delivery_breach_rate DESC, dominant_state, "year", quarter LIMIT 10
