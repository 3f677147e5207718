SELECT service_date, station_id, station_name, direction, count(*)::BIGINT AS rows,
       count(DISTINCT [h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24])::BIGINT AS versions, count(DISTINCT source_file)::BIGINT AS files
FROM metro_hourly GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
