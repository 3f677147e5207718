WITH r AS (
  SELECT year(service_date)::INTEGER AS year, direction, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL),
y AS (SELECT year, coalesce(sum(total) FILTER (WHERE direction = '승차'), 0) AS b,
             coalesce(sum(total) FILTER (WHERE direction = '하차'), 0) AS a FROM r GROUP BY year),
k AS (SELECT 'traffic' AS kpi, year, (a + b)::BIGINT AS value FROM y
      UNION ALL SELECT 'boardings', year, b::BIGINT FROM y
      UNION ALL SELECT 'alightings', year, a::BIGINT FROM y)
SELECT k.kpi, k.year, k.value,
       CASE WHEN p.value IS NOT NULL AND p.value <> 0 THEN 100.0 * (k.value - p.value) / p.value END::DOUBLE AS pct_change
FROM k LEFT JOIN k p ON p.kpi = k.kpi AND p.year = k.year - 1
