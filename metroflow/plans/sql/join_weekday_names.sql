SELECT service_date, weekday, station_id, station_name, direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24, source_file, loaded_at, CASE weekday WHEN 0 THEN '월요일' WHEN 1 THEN '화요일' WHEN 2 THEN '수요일' WHEN 3 THEN '목요일'
       WHEN 4 THEN '금요일' WHEN 5 THEN '토요일' WHEN 6 THEN '일요일' END AS weekday_name FROM metro_hourly
