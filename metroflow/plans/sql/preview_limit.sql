SELECT service_date, weekday, station_id, station_name, direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24, source_file, loaded_at FROM metro_hourly ORDER BY service_date ASC NULLS FIRST, weekday ASC NULLS FIRST, station_id ASC NULLS FIRST, station_name ASC NULLS FIRST, direction ASC NULLS FIRST, h05 ASC NULLS FIRST, h06 ASC NULLS FIRST, h07 ASC NULLS FIRST, h08 ASC NULLS FIRST, h09 ASC NULLS FIRST, h10 ASC NULLS FIRST, h11 ASC NULLS FIRST, h12 ASC NULLS FIRST, h13 ASC NULLS FIRST, h14 ASC NULLS FIRST, h15 ASC NULLS FIRST, h16 ASC NULLS FIRST, h17 ASC NULLS FIRST, h18 ASC NULLS FIRST, h19 ASC NULLS FIRST, h20 ASC NULLS FIRST, h21 ASC NULLS FIRST, h22 ASC NULLS FIRST, h23 ASC NULLS FIRST, h24 ASC NULLS FIRST, source_file ASC NULLS FIRST, loaded_at ASC NULLS FIRST LIMIT 50
