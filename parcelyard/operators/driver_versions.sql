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
  FROM veff)
SELECT * FROM versions
