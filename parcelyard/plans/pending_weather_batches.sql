SELECT CAST(batch_no AS INTEGER) AS batch_no, list(zone_id ORDER BY zone_id) AS zone_ids,
  list(centroid_lat ORDER BY zone_id) AS latitudes, list(centroid_lng ORDER BY zone_id) AS longitudes, true AS complete
FROM (SELECT zone_id, centroid_lat, centroid_lng, (row_number() OVER (ORDER BY zone_id) - 1) // 10 + 1 AS batch_no
      FROM zones WHERE zone_id NOT IN (SELECT zone_id FROM weather_daily)) p
GROUP BY batch_no ORDER BY batch_no
