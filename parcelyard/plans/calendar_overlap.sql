WITH
hr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "year", country_code ORDER BY fetched_at DESC) AS rn
                 FROM holiday_responses
                 WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') r WHERE rn = 1),
hol AS (
  SELECT DISTINCT CAST(h.e."date" AS DATE) AS holiday_date, h.e.localName AS local_name, h.e."name" AS "name",
         h.e.countryCode AS country_code
  FROM (SELECT unnest(from_json(body, '[{"date":"VARCHAR","localName":"VARCHAR","name":"VARCHAR","countryCode":"VARCHAR"}]')) AS e FROM hr) h),
evdays AS (
  SELECT event_name, CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS event_date
  FROM campaign_ranges WHERE start_date <= end_date)
SELECT DISTINCT h.holiday_date AS overlap_date, h.local_name, e.event_name
FROM (SELECT DISTINCT holiday_date, local_name FROM hol) h JOIN evdays e ON e.event_date = h.holiday_date
