WITH r AS (SELECT *, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly WHERE direction IN ('승차', '하차')),
s AS (SELECT u.s.slot AS slot, coalesce(sum(u.s.v), 0) AS riders
      FROM r, UNNEST([{'slot': 5, 'v': h05}, {'slot': 6, 'v': h06}, {'slot': 7, 'v': h07}, {'slot': 8, 'v': h08}, {'slot': 9, 'v': h09}, {'slot': 10, 'v': h10}, {'slot': 11, 'v': h11}, {'slot': 12, 'v': h12}, {'slot': 13, 'v': h13}, {'slot': 14, 'v': h14}, {'slot': 15, 'v': h15}, {'slot': 16, 'v': h16}, {'slot': 17, 'v': h17}, {'slot': 18, 'v': h18}, {'slot': 19, 'v': h19}, {'slot': 20, 'v': h20}, {'slot': 21, 'v': h21}, {'slot': 22, 'v': h22}, {'slot': 23, 'v': h23}, {'slot': 24, 'v': h24}]) AS u(s) GROUP BY 1)
SELECT (SELECT coalesce(sum(total), 0)::BIGINT FROM r) AS traffic,
       (SELECT avg(total)::DOUBLE FROM r WHERE direction = '승차') AS avg_boarding_total,
       (SELECT avg(total)::DOUBLE FROM r WHERE direction = '하차') AS avg_alighting_total,
       (SELECT slot::INTEGER FROM s ORDER BY riders DESC, slot LIMIT 1) AS busiest_slot
