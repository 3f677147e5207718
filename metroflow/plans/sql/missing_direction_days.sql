WITH r AS (SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total
  FROM metro_hourly
  WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL)
SELECT skey AS station_id, service_date,
       CASE WHEN bool_or(direction = '승차') THEN '하차' ELSE '승차' END AS missing
FROM r GROUP BY 1, 2
HAVING bool_or(direction = '승차') <> bool_or(direction = '하차')
