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
        OR zone_id IS DISTINCT FROM p_zone)
SELECT driver_id, full_name, vehicle_type, zone_id, hire_date, status, valid_from, valid_to FROM hist
