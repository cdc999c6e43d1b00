WITH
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
days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2018-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date),
hpick AS (
  SELECT holiday_date, arg_min(local_name, local_name) AS holiday_name,
         arg_min(holiday_impact_tier, local_name || chr(1) || holiday_impact_tier) AS holiday_impact_tier
  FROM holcal GROUP BY holiday_date),
epick AS (
  SELECT event_date, min(commercial_event_name) AS commercial_event_name,
         arg_min(commercial_event_tier, commercial_event_name || chr(1) || commercial_event_tier) AS commercial_event_tier
  FROM evcal GROUP BY event_date),
dimdate AS (
  SELECT CAST(strftime(CAST(d.full_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key, d.full_date, CAST(dayofweek(d.full_date) AS INTEGER) AS day_of_week,
         CAST(month(d.full_date) AS INTEGER) AS "month", CAST(quarter(d.full_date) AS INTEGER) AS quarter,
         CAST(year(d.full_date) AS INTEGER) AS "year", dayofweek(d.full_date) IN (0, 6) AS is_weekend,
         h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name,
         coalesce(h.holiday_impact_tier, 'Tier_3_Neutral') AS holiday_impact_tier,
         e.event_date IS NOT NULL AS is_commercial_event, e.commercial_event_name,
         coalesce(e.commercial_event_tier, 'Tier_3_Neutral') AS commercial_event_tier,
         d.full_date >= DATE '2017-01-01' AND d.full_date < DATE '2018-09-01' AS is_clean_window_flag
  FROM days d LEFT JOIN hpick h ON h.holiday_date = d.full_date LEFT JOIN epick e ON e.event_date = d.full_date)
SELECT * FROM dimdate
