WITH r AS (SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS station_id, service_date, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
           WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL),
m AS (SELECT station_id, date_trunc('month', service_date)::DATE AS month,
             sum(total)::DOUBLE / count(DISTINCT service_date) AS level
      FROM r GROUP BY 1, 2),
cuts AS (SELECT c.station_id, c.month,
                avg(m.level) FILTER (WHERE m.month < c.month) AS level_before,
                avg(m.level) FILTER (WHERE m.month >= c.month) AS level_after,
                var_pop(m.level) FILTER (WHERE m.month < c.month) * count(*) FILTER (WHERE m.month < c.month)
                + var_pop(m.level) FILTER (WHERE m.month >= c.month) * count(*) FILTER (WHERE m.month >= c.month) AS cost
         FROM m c JOIN m USING (station_id) GROUP BY 1, 2
         HAVING count(*) FILTER (WHERE m.month < c.month) > 0 AND min(m.level) <> max(m.level)),
best AS (SELECT station_id, min(cost) AS least FROM cuts GROUP BY 1)
SELECT station_id, min(month) AS shift_month, arg_min(level_before, month) AS level_before, arg_min(level_after, month) AS level_after
FROM cuts JOIN best USING (station_id)
WHERE cost <= least + 1e-9 * greatest(least, 1)
GROUP BY 1
