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
  WHERE rn = 1)
SELECT zone_id, weather_date, temp_avg_c, temp_min_c, temp_max_c, precipitation_mm, source, loaded_at FROM wx
