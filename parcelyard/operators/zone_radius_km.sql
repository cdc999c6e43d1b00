WITH
zipmap AS (
  SELECT zip, min(zone_id) AS zone_id
  FROM (SELECT CASE WHEN zip_code_prefix IS NULL OR regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS zip, zone_id FROM zip_zones) m
  WHERE zip IS NOT NULL GROUP BY zip)
, pts AS (
  SELECT zm.zone_id, g.geolocation_lat AS lat1, g.geolocation_lng AS lng1, z.centroid_lat AS lat2, z.centroid_lng AS lng2
  FROM geolocation g JOIN zipmap zm ON zm.zip = CASE WHEN g.geolocation_zip_code_prefix IS NULL OR regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END
  JOIN zones z ON z.zone_id = zm.zone_id
  WHERE g.geolocation_lat BETWEEN -35 AND 5 AND g.geolocation_lng BETWEEN -75 AND -30),
d AS (
  SELECT zone_id, pow(sin(radians(lat2 - lat1) / 2), 2)
           + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lng2 - lng1) / 2), 2) AS a
  FROM pts)
SELECT zone_id, count(*) AS point_count, max(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))) AS max_km,
       avg(2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a))) AS mean_km
FROM d GROUP BY zone_id
