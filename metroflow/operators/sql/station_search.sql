WITH cand AS (
  SELECT DISTINCT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS station_id, regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') AS station_name FROM metro_hourly
  WHERE station_id IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') <> ''),
terms AS (SELECT term_id, lower(regexp_replace(regexp_replace(term, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '')) AS needle FROM search_terms)
SELECT DISTINCT t.term_id, c.station_id, c.station_name
FROM terms t JOIN cand c ON contains(lower(c.station_name), t.needle) OR contains(lower(c.station_id), t.needle)
WHERE t.needle IS NOT NULL AND t.needle <> ''
