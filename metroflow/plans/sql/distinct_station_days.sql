SELECT DISTINCT service_date, station_id, station_name FROM metro_hourly
