SELECT service_date, weekday, station_id, station_name, direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24, source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY service_date, station_id, station_name, direction
                               ORDER BY source_file, h05 ASC NULLS LAST, h06 ASC NULLS LAST, h07 ASC NULLS LAST, h08 ASC NULLS LAST, h09 ASC NULLS LAST, h10 ASC NULLS LAST, h11 ASC NULLS LAST, h12 ASC NULLS LAST, h13 ASC NULLS LAST, h14 ASC NULLS LAST, h15 ASC NULLS LAST, h16 ASC NULLS LAST, h17 ASC NULLS LAST, h18 ASC NULLS LAST, h19 ASC NULLS LAST, h20 ASC NULLS LAST, h21 ASC NULLS LAST, h22 ASC NULLS LAST, h23 ASC NULLS LAST, h24 ASC NULLS LAST) AS rn
  FROM metro_hourly) WHERE rn = 1
