WITH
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
  FROM wx w LEFT JOIN pct p ON p.zone_id = w.zone_id LEFT JOIN dimzone z ON z.zone_id = w.zone_id)
SELECT * FROM dimweather
