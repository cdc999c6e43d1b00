SELECT zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM (SELECT *, row_number() OVER (PARTITION BY zip_code_prefix
        ORDER BY geolocation_lat, geolocation_lng, geolocation_city, geolocation_state) AS rn
      FROM (SELECT CASE WHEN geolocation_zip_code_prefix IS NULL OR regexp_replace(geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN length(regexp_replace(regexp_replace(geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '')) < 5 THEN lpad(regexp_replace(regexp_replace(geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', ''), 5, '0') ELSE regexp_replace(regexp_replace(geolocation_zip_code_prefix, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS zip_code_prefix, geolocation_lat, geolocation_lng,
                   geolocation_city, geolocation_state FROM geolocation) g
      WHERE zip_code_prefix IS NOT NULL) r WHERE rn = 1
