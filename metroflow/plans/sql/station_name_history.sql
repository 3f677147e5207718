SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS station_id, regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') AS station_name,
       min(service_date) AS first_date, max(service_date) AS last_date, count(*)::BIGINT AS rows
FROM metro_hourly
WHERE station_id IS NOT NULL AND service_date IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') <> ''
GROUP BY 1, 2
