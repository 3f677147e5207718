WITH r AS (
  SELECT year(service_date)::INTEGER AS year, direction, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT AS am, coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS pm
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL)
SELECT year, direction, sum(am)::BIGINT AS am, sum(pm)::BIGINT AS pm,
       CASE WHEN sum(am) + sum(pm) <> 0 THEN sum(am) / (sum(am) + sum(pm)) END::DOUBLE AS am_share
FROM r GROUP BY 1, 2
