WITH
snap AS (SELECT DISTINCT * FROM driver_snapshots),
chg AS (
  SELECT *, lag(status) OVER w AS p_status, lag(vehicle_type) OVER w AS p_vehicle, lag(zone_id) OVER w AS p_zone,
         row_number() OVER w AS rn
  FROM snap WINDOW w AS (PARTITION BY driver_id ORDER BY snapshot_at)),
hist AS (
  SELECT driver_id, full_name, vehicle_type, zone_id, hire_date, status, snapshot_at AS valid_from,
         lead(snapshot_at) OVER (PARTITION BY driver_id ORDER BY snapshot_at) AS valid_to
  FROM chg
  WHERE rn = 1 OR status IS DISTINCT FROM p_status OR vehicle_type IS DISTINCT FROM p_vehicle
        OR zone_id IS DISTINCT FROM p_zone),
hist1 AS (
  SELECT * FROM (SELECT *, CAST(valid_from AS DATE) AS start_day,
                        row_number() OVER (PARTITION BY driver_id, CAST(valid_from AS DATE) ORDER BY valid_from DESC) AS rd
                 FROM hist) h WHERE rd = 1),
vnum AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY driver_id ORDER BY valid_from) AS INTEGER) AS version_number FROM hist1),
veff AS (
  SELECT *, CASE WHEN version_number = 1 THEN CAST(hire_date AS DATE) ELSE start_day END AS row_effective_date FROM vnum),
versions AS (
  SELECT md5(concat_ws('-', coalesce(CAST(driver_id AS VARCHAR), '_parcelyard_null_'), coalesce(CAST(version_number AS VARCHAR), '_parcelyard_null_'))) AS driver_version_id, driver_id, version_number,
         full_name AS driver_name, vehicle_type, zone_id AS home_zone_id, CAST(hire_date AS DATE) AS hire_date,
         status AS driver_status, row_effective_date,
         coalesce(CAST(lead(row_effective_date) OVER (PARTITION BY driver_id ORDER BY valid_from) - INTERVAL 1 DAY AS DATE),
                  DATE '9999-12-31') AS row_end_date,
         lead(row_effective_date) OVER (PARTITION BY driver_id ORDER BY valid_from) IS NULL AS is_current
  FROM veff),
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
att AS (
  SELECT *, CAST(attempt_timestamp AS DATE) AS attempt_date, attempt_number = 1 AS is_first_attempt_flag,
         attempt_number = max(attempt_number) OVER (PARTITION BY order_id) AS is_final_attempt_flag,
         count(*) OVER (PARTITION BY order_id) AS total_attempts_for_order
  FROM (SELECT DISTINCT * FROM delivery_attempts) d),
enr AS (
  SELECT a.attempt_id, a.order_id, a.driver_id, a.zone_id, a.attempt_number, a.attempt_timestamp, a.attempt_date,
         a.attempt_status, a.failed_reason_id, a.is_first_attempt_flag, a.is_final_attempt_flag,
         a.total_attempts_for_order, v.version_number AS driver_version_number, dw.weather_severity_bucket,
         CASE WHEN v.version_number IS NULL THEN NULL ELSE a.zone_id = v.home_zone_id END AS is_home_zone_driver_flag
  FROM att a
  LEFT JOIN versions v ON v.driver_id = a.driver_id AND a.attempt_date BETWEEN v.row_effective_date AND v.row_end_date
  LEFT JOIN dimweather dw ON dw.zone_id = a.zone_id AND dw.weather_date = a.attempt_date),
fatt AS (
  SELECT e.attempt_id, e.order_id, e.attempt_number, e.attempt_timestamp, e.attempt_status AS attempt_outcome,
         CASE WHEN CAST(e.attempt_date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' THEN CAST(strftime(CAST(e.attempt_date AS DATE), '%Y%m%d') AS INTEGER) END AS attempt_date_key, z.zone_key,
         CASE WHEN e.driver_version_number IS NOT NULL THEN md5(md5(concat_ws('-', coalesce(CAST(e.driver_id AS VARCHAR), '_parcelyard_null_'), coalesce(CAST(e.driver_version_number AS VARCHAR), '_parcelyard_null_')))) END AS driver_key_raw,
         CASE WHEN e.weather_severity_bucket IS NOT NULL THEN md5(concat_ws('-', coalesce(CAST(e.zone_id AS VARCHAR), '_parcelyard_null_'), coalesce(CAST(e.attempt_date AS VARCHAR), '_parcelyard_null_'))) END AS weather_key,
         CASE WHEN e.failed_reason_id IN ('FR01','FR02','FR03','FR04','FR05','FR06','FR07','FR08','FR09')
              THEN md5(concat_ws('-', coalesce(CAST(e.failed_reason_id AS VARCHAR), '_parcelyard_null_'))) END AS failed_reason_key,
         e.is_first_attempt_flag, e.is_final_attempt_flag, e.is_home_zone_driver_flag
  FROM enr e LEFT JOIN dimzone z ON z.zone_id = e.zone_id)
SELECT count(*) AS total_delivery_attempts,
  CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE count(*) FILTER (WHERE is_first_attempt_flag AND attempt_outcome = 'success') / count(DISTINCT order_id) END AS first_attempt_success_rate,
  CASE WHEN count(DISTINCT order_id) = 0 THEN NULL ELSE count(*) / count(DISTINCT order_id) END AS average_attempts_per_order,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE attempt_outcome = 'failed') / count(*) END AS attempt_failure_rate
FROM fatt
