WITH
zipmap AS (
  SELECT zip, min(zone_id) AS zone_id
  FROM (SELECT CASE WHEN zip_code_prefix IS NULL OR regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS zip, zone_id FROM zip_zones) m
  WHERE zip IS NOT NULL GROUP BY zip)
SELECT zm.zone_id, count(DISTINCT (g.geolocation_lat, g.geolocation_lng)) AS distinct_points
FROM geolocation g JOIN zipmap zm ON zm.zip = CASE WHEN g.geolocation_zip_code_prefix IS NULL OR regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(g.geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END
GROUP BY zm.zone_id ORDER BY distinct_points DESC, zm.zone_id LIMIT 5
