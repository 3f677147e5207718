SELECT direction, u.s.slot::INTEGER AS slot, avg(u.s.v)::DOUBLE AS mean_riders, count(u.s.v)::BIGINT AS n
FROM (SELECT direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24 FROM metro_hourly WHERE direction IN ('승차', '하차')) m,
  UNNEST([{'slot': 5, 'v': h05}, {'slot': 6, 'v': h06}, {'slot': 7, 'v': h07}, {'slot': 8, 'v': h08}, {'slot': 9, 'v': h09}, {'slot': 10, 'v': h10}, {'slot': 11, 'v': h11}, {'slot': 12, 'v': h12}, {'slot': 13, 'v': h13}, {'slot': 14, 'v': h14}, {'slot': 15, 'v': h15}, {'slot': 16, 'v': h16}, {'slot': 17, 'v': h17}, {'slot': 18, 'v': h18}, {'slot': 19, 'v': h19}, {'slot': 20, 'v': h20}, {'slot': 21, 'v': h21}, {'slot': 22, 'v': h22}, {'slot': 23, 'v': h23}, {'slot': 24, 'v': h24}]) AS u(s)
GROUP BY direction, slot
