SELECT service_date, station_id, station_name, direction FROM metro_hourly
