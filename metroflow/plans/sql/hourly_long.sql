SELECT service_date, station_id, station_name, direction, u.s.slot::INTEGER AS slot, u.s.riders::INTEGER AS riders
FROM metro_hourly, UNNEST([{'slot': 5, 'riders': h05}, {'slot': 6, 'riders': h06}, {'slot': 7, 'riders': h07}, {'slot': 8, 'riders': h08}, {'slot': 9, 'riders': h09}, {'slot': 10, 'riders': h10}, {'slot': 11, 'riders': h11}, {'slot': 12, 'riders': h12}, {'slot': 13, 'riders': h13}, {'slot': 14, 'riders': h14}, {'slot': 15, 'riders': h15}, {'slot': 16, 'riders': h16}, {'slot': 17, 'riders': h17}, {'slot': 18, 'riders': h18}, {'slot': 19, 'riders': h19}, {'slot': 20, 'riders': h20}, {'slot': 21, 'riders': h21}, {'slot': 22, 'riders': h22}, {'slot': 23, 'riders': h23}, {'slot': 24, 'riders': h24}]) AS u(s)
