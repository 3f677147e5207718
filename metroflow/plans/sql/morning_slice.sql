SELECT service_date, station_id, station_name, direction, h05, h06, h07, h08, h09, h10, h11 FROM metro_hourly WHERE direction = '승차'
