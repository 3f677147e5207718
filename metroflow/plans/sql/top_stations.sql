WITH r AS (
  SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
  WHERE direction IN ('승차', '하차') AND station_id IS NOT NULL),
t AS (SELECT skey, sum(total)::BIGINT AS traffic FROM r GROUP BY skey),
nm AS (
  SELECT skey, regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') AS name, service_date FROM r
  WHERE service_date IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') IS NOT NULL AND regexp_replace(regexp_replace(station_name, '^[\s\x{3000}]+', ''), '[\s\x{3000}]+$', '') <> ''),
best AS (
  SELECT skey, min(name) AS station_name FROM (
    SELECT *, max(service_date) OVER (PARTITION BY skey) AS last_d FROM nm) WHERE service_date = last_d
  GROUP BY skey)
SELECT (row_number() OVER (ORDER BY traffic DESC, t.skey))::INTEGER AS rank, t.skey AS station_id, best.station_name, traffic
FROM t LEFT JOIN best USING (skey)
ORDER BY traffic DESC, t.skey LIMIT 10
