SELECT b.bin_label, coalesce(c.n, 0) AS zone_count,
  100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM zones) AS zone_pct
FROM (VALUES ('0-5', 0), ('5-10', 1), ('10-50', 2), ('50-100', 3), ('100-500', 4), ('500-1000', 5), ('1000+', 6)) b(bin_label, ord)
LEFT JOIN (SELECT CASE WHEN point_count > 1000 THEN '1000+' WHEN point_count > 500 THEN '500-1000'
                       WHEN point_count > 100 THEN '100-500' WHEN point_count > 50 THEN '50-100'
                       WHEN point_count > 10 THEN '10-50' WHEN point_count > 5 THEN '5-10'
                       WHEN point_count > 0 THEN '0-5' END AS bin_label, count(*) AS n
           FROM zones GROUP BY 1) c ON c.bin_label = b.bin_label
ORDER BY b.ord
