WITH f AS (
  SELECT service_date, lower(strip_accents(rtrim(station_id, ' '))) AS k1, lower(strip_accents(rtrim(station_name, ' '))) AS k2, lower(strip_accents(rtrim(direction, ' '))) AS k3,
         coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT AS am, coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS pm,
         row_number() OVER (PARTITION BY service_date, lower(strip_accents(rtrim(station_id, ' '))), lower(strip_accents(rtrim(station_name, ' '))), lower(strip_accents(rtrim(direction, ' ')))
                            ORDER BY source_file, h05 ASC NULLS LAST, h06 ASC NULLS LAST, h07 ASC NULLS LAST, h08 ASC NULLS LAST, h09 ASC NULLS LAST, h10 ASC NULLS LAST, h11 ASC NULLS LAST, h12 ASC NULLS LAST, h13 ASC NULLS LAST, h14 ASC NULLS LAST, h15 ASC NULLS LAST, h16 ASC NULLS LAST, h17 ASC NULLS LAST, h18 ASC NULLS LAST, h19 ASC NULLS LAST, h20 ASC NULLS LAST, h21 ASC NULLS LAST, h22 ASC NULLS LAST, h23 ASC NULLS LAST, h24 ASC NULLS LAST) AS rn
  FROM metro_hourly
  WHERE service_date IS NOT NULL AND station_id IS NOT NULL AND station_name IS NOT NULL AND direction IS NOT NULL),
r AS (
  SELECT request_id, upper(period) AS period,
         CASE WHEN regexp_full_match(service_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?')
              THEN TRY_CAST(substr(service_date, 1, 10) AS DATE) END AS d,
         lower(strip_accents(rtrim(station_id, ' '))) AS k1, lower(strip_accents(rtrim(station_name, ' '))) AS k2, lower(strip_accents(rtrim(direction, ' '))) AS k3
  FROM total_requests)
SELECT r.request_id,
       (CASE WHEN r.period = 'AM' THEN f.am WHEN r.period = 'PM' THEN f.pm ELSE f.am + f.pm END)::BIGINT AS total
FROM r LEFT JOIN f ON f.rn = 1 AND f.service_date = r.d AND f.k1 = r.k1 AND f.k2 = r.k2 AND f.k3 = r.k3
