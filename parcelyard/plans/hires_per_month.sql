SELECT strftime(hire_date, '%Y-%m') AS hire_month, count(*) AS hires
FROM (SELECT driver_id, arg_max(hire_date, snapshot_at) AS hire_date FROM driver_snapshots GROUP BY driver_id) d
GROUP BY 1 ORDER BY 1
