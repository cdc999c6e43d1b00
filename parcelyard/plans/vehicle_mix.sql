SELECT vehicle_type, count(DISTINCT driver_id) AS driver_count,
  count(DISTINCT driver_id) / (SELECT count(DISTINCT driver_id) FROM (SELECT DISTINCT * FROM driver_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM driver_snapshots)) t) AS driver_share
FROM (SELECT DISTINCT * FROM driver_snapshots WHERE snapshot_at = (SELECT max(snapshot_at) FROM driver_snapshots)) s GROUP BY vehicle_type
