SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS station_id, avg(h08)::DOUBLE AS avg_h08, count(h08)::BIGINT AS n FROM metro_hourly GROUP BY 1
