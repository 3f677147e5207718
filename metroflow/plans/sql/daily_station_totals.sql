WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY service_date, station_id, station_name, direction
                                 ORDER BY source_file, h05 ASC NULLS LAST, h06 ASC NULLS LAST, h07 ASC NULLS LAST, h08 ASC NULLS LAST, h09 ASC NULLS LAST, h10 ASC NULLS LAST, h11 ASC NULLS LAST, h12 ASC NULLS LAST, h13 ASC NULLS LAST, h14 ASC NULLS LAST, h15 ASC NULLS LAST, h16 ASC NULLS LAST, h17 ASC NULLS LAST, h18 ASC NULLS LAST, h19 ASC NULLS LAST, h20 ASC NULLS LAST, h21 ASC NULLS LAST, h22 ASC NULLS LAST, h23 ASC NULLS LAST, h24 ASC NULLS LAST) AS rn
    FROM metro_hourly WHERE service_date = DATE '2008-01-01') WHERE rn = 1),
t AS (SELECT service_date, station_id, station_name, direction, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT AS am, coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS pm FROM f),
g AS (SELECT DISTINCT service_date, station_id, station_name FROM metro_hourly WHERE service_date = DATE '2008-01-01')
SELECT g.service_date, g.station_id, g.station_name,
       b.am AS am_boardings, b.pm AS pm_boardings, b.am + b.pm AS boardings,
       a.am AS am_alightings, a.pm AS pm_alightings, a.am + a.pm AS alightings
FROM g
LEFT JOIN t b ON b.service_date = g.service_date AND b.station_id = g.station_id AND b.station_name = g.station_name AND b.direction = '승차'
LEFT JOIN t a ON a.service_date = g.service_date AND a.station_id = g.station_id AND a.station_name = g.station_name AND a.direction = '하차'
