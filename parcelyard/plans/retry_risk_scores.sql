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
heavy AS (
  SELECT zone_id, weather_date, precipitation_mm FROM wx WHERE precipitation_mm > 20),
hr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "year", country_code ORDER BY fetched_at DESC) AS rn
                 FROM holiday_responses
                 WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') r WHERE rn = 1),
hol AS (
  SELECT DISTINCT CAST(h.e."date" AS DATE) AS holiday_date, h.e.localName AS local_name, h.e."name" AS "name",
         h.e.countryCode AS country_code
  FROM (SELECT unnest(from_json(body, '[{"date":"VARCHAR","localName":"VARCHAR","name":"VARCHAR","countryCode":"VARCHAR"}]')) AS e FROM hr) h),
dailyc AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS order_date, count(DISTINCT order_id) AS order_count
  FROM shop_orders GROUP BY 1),
evdays AS (
  SELECT event_name, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM campaign_ranges WHERE start_date <= end_date),
win AS (
  SELECT * FROM dailyc WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2018-08-31'),
base AS (
  SELECT avg(order_count) AS baseline FROM win
  WHERE order_date NOT IN (SELECT holiday_date FROM hol) AND order_date NOT IN (SELECT event_date FROM evdays)),
evs AS (
  SELECT c.event_name AS "name", count(w.order_date) AS day_count, avg(w.order_count) AS mean_orders
  FROM (SELECT DISTINCT event_name FROM campaign_ranges) c LEFT JOIN evdays e ON e.event_name = c.event_name
  LEFT JOIN win w ON w.order_date = e.event_date GROUP BY c.event_name),
hols AS (
  SELECT n.local_name AS "name", count(w.order_date) AS day_count, avg(w.order_count) AS mean_orders
  FROM (SELECT DISTINCT local_name FROM hol) n
  LEFT JOIN (SELECT DISTINCT local_name, holiday_date FROM hol
             WHERE holiday_date NOT IN (SELECT event_date FROM evdays)) hd ON hd.local_name = n.local_name
  LEFT JOIN win w ON w.order_date = hd.holiday_date GROUP BY n.local_name),
imp0 AS (
  SELECT k.kind, k."name", k.day_count, k.mean_orders, b.baseline,
         CASE WHEN b.baseline <> 0 THEN (k.mean_orders - b.baseline) / b.baseline * 100 END AS lift_pct
  FROM (SELECT 'event' AS kind, * FROM evs UNION ALL SELECT 'holiday' AS kind, * FROM hols) k CROSS JOIN base b),
imp AS (SELECT *, CASE WHEN lift_pct IS NULL OR isnan(lift_pct) THEN 'Tier_3_Neutral' WHEN lift_pct >= 50 THEN 'Tier_1_Mega_Boost' WHEN lift_pct >= 15 THEN 'Tier_2_High_Boost' WHEN lift_pct >= -15 THEN 'Tier_3_Neutral' WHEN lift_pct >= -50 THEN 'Tier_4_Mild_Drop' ELSE 'Tier_5_Severe_Drop' END AS impact_tier FROM imp0),
holcal AS (
  SELECT h.holiday_date, h.country_code, h.local_name, h."name",
         coalesce(i.impact_tier, 'Tier_3_Neutral') AS holiday_impact_tier
  FROM (SELECT DISTINCT holiday_date, country_code, local_name, "name" FROM hol) h
  LEFT JOIN imp i ON i.kind = 'holiday' AND i."name" = h.local_name),
evcal AS (
  SELECT e.event_date, e.event_name AS commercial_event_name,
         coalesce(i.impact_tier, 'Tier_3_Neutral') AS commercial_event_tier
  FROM evdays e LEFT JOIN imp i ON i.kind = 'event' AND i."name" = e.event_name),
calrisk AS (
  SELECT coalesce(e.d, h.d) AS calendar_date, coalesce(e.tier, h.tier) AS effective_tier,
         CASE coalesce(e.tier, h.tier) WHEN 'Tier_1_Mega_Boost' THEN 0.30 WHEN 'Tier_2_High_Boost' THEN 0.15 ELSE 0.0 END AS calendar_bonus
  FROM (SELECT holiday_date AS d, min(holiday_impact_tier) AS tier
        FROM holcal WHERE holiday_impact_tier IS NOT NULL GROUP BY holiday_date) h
  FULL OUTER JOIN (SELECT event_date AS d, max(commercial_event_tier) AS tier FROM evcal
                   WHERE commercial_event_tier IS NOT NULL GROUP BY event_date) e ON e.d = h.d)
SELECT l.order_id, l.zone_id, CAST(l.delivered_ts AS DATE) AS delivery_date,
  CAST(greatest(0, floor(l.estimated_delivery_delay_days)) AS INTEGER) AS days_late,
  h.zone_id IS NOT NULL AS heavy_rain, coalesce(c.calendar_bonus, 0.0) AS calendar_bonus,
  least(0.85, 0.05 + 0.15 * CAST(greatest(0, floor(l.estimated_delivery_delay_days)) AS INTEGER) + 0.10
        + CASE WHEN h.zone_id IS NOT NULL THEN 0.20 ELSE 0.0 END + coalesce(c.calendar_bonus, 0.0)) AS retry_risk
FROM lc l LEFT JOIN heavy h ON h.zone_id = l.zone_id AND h.weather_date = CAST(l.delivered_ts AS DATE)
LEFT JOIN calrisk c ON c.calendar_date = CAST(l.delivered_ts AS DATE)
WHERE l.is_successful_flag AND l.zone_id IS NOT NULL
