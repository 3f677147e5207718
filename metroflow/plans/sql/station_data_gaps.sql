WITH d AS (SELECT DISTINCT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS station_id, service_date FROM metro_hourly
           WHERE station_id IS NOT NULL AND service_date IS NOT NULL),
n AS (SELECT *, lead(service_date) OVER (PARTITION BY station_id ORDER BY service_date) AS following FROM d)
SELECT station_id, service_date + 1 AS gap_start, following - 1 AS gap_end, (following - service_date - 1)::INTEGER AS days
FROM n WHERE following - service_date > 1
