WITH d AS (
  SELECT source_file, loaded_at, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC) AS age
  FROM (SELECT DISTINCT source_file, loaded_at FROM metro_hourly)),
two AS (SELECT * FROM d WHERE age <= 2 AND source_file IN (SELECT source_file FROM d WHERE age = 2)),
f AS (
  SELECT * FROM (
    SELECT m.*, two.age, row_number() OVER (PARTITION BY m.source_file, m.loaded_at, service_date, station_id, station_name, direction
                                            ORDER BY h05 ASC NULLS LAST, h06 ASC NULLS LAST, h07 ASC NULLS LAST, h08 ASC NULLS LAST, h09 ASC NULLS LAST, h10 ASC NULLS LAST, h11 ASC NULLS LAST, h12 ASC NULLS LAST, h13 ASC NULLS LAST, h14 ASC NULLS LAST, h15 ASC NULLS LAST, h16 ASC NULLS LAST, h17 ASC NULLS LAST, h18 ASC NULLS LAST, h19 ASC NULLS LAST, h20 ASC NULLS LAST, h21 ASC NULLS LAST, h22 ASC NULLS LAST, h23 ASC NULLS LAST, h24 ASC NULLS LAST) AS rn
    FROM metro_hourly m JOIN two USING (source_file, loaded_at)) WHERE rn = 1),
pairs AS (
  SELECT n.source_file, o.loaded_at AS previous_loaded_at, n.loaded_at AS latest_loaded_at,
         n.service_date, n.station_id, n.station_name, n.direction,
         [{'slot': 5, 'old_riders': o.h05, 'new_riders': n.h05}, {'slot': 6, 'old_riders': o.h06, 'new_riders': n.h06}, {'slot': 7, 'old_riders': o.h07, 'new_riders': n.h07}, {'slot': 8, 'old_riders': o.h08, 'new_riders': n.h08}, {'slot': 9, 'old_riders': o.h09, 'new_riders': n.h09}, {'slot': 10, 'old_riders': o.h10, 'new_riders': n.h10}, {'slot': 11, 'old_riders': o.h11, 'new_riders': n.h11}, {'slot': 12, 'old_riders': o.h12, 'new_riders': n.h12}, {'slot': 13, 'old_riders': o.h13, 'new_riders': n.h13}, {'slot': 14, 'old_riders': o.h14, 'new_riders': n.h14}, {'slot': 15, 'old_riders': o.h15, 'new_riders': n.h15}, {'slot': 16, 'old_riders': o.h16, 'new_riders': n.h16}, {'slot': 17, 'old_riders': o.h17, 'new_riders': n.h17}, {'slot': 18, 'old_riders': o.h18, 'new_riders': n.h18}, {'slot': 19, 'old_riders': o.h19, 'new_riders': n.h19}, {'slot': 20, 'old_riders': o.h20, 'new_riders': n.h20}, {'slot': 21, 'old_riders': o.h21, 'new_riders': n.h21}, {'slot': 22, 'old_riders': o.h22, 'new_riders': n.h22}, {'slot': 23, 'old_riders': o.h23, 'new_riders': n.h23}, {'slot': 24, 'old_riders': o.h24, 'new_riders': n.h24}] AS cells
  FROM f n JOIN f o ON n.age = 1 AND o.age = 2 AND n.source_file = o.source_file
   AND n.service_date IS NOT DISTINCT FROM o.service_date AND n.station_id IS NOT DISTINCT FROM o.station_id
   AND n.station_name IS NOT DISTINCT FROM o.station_name AND n.direction IS NOT DISTINCT FROM o.direction)
SELECT source_file, previous_loaded_at, latest_loaded_at, service_date, station_id, station_name, direction,
       u.c.slot::INTEGER AS slot, u.c.old_riders::INTEGER AS old_riders, u.c.new_riders::INTEGER AS new_riders
FROM pairs, UNNEST(cells) AS u(c)
WHERE u.c.old_riders IS DISTINCT FROM u.c.new_riders
