WITH
dimzone AS (
  SELECT md5(concat_ws('-', coalesce(CAST(zone_id AS VARCHAR), '_parcelyard_null_'))) AS zone_key, zone_id, centroid_lat, centroid_lng, point_count, dominant_state,
         dominant_state || '-' || CASE WHEN rk < 10000 THEN lpad(CAST(rk AS VARCHAR), 4, '0')
                                       ELSE CAST(rk AS VARCHAR) END AS zone_label
  FROM (SELECT *, row_number() OVER (PARTITION BY dominant_state ORDER BY zone_id) AS rk FROM zones) z)
SELECT zone_key, zone_id, centroid_lat, centroid_lng, point_count, dominant_state, zone_label FROM dimzone
