WITH r AS (
  SELECT year(service_date)::INTEGER AS year, CASE WHEN month(service_date) IN (3, 4, 5) THEN '봄' WHEN month(service_date) IN (6, 7, 8) THEN '여름' WHEN month(service_date) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season, service_date, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL),
s AS (SELECT year, season, sum(total)::BIGINT AS traffic, count(DISTINCT service_date)::BIGINT AS days,
             (sum(total) / count(DISTINCT service_date))::DOUBLE AS traffic_per_day FROM r GROUP BY 1, 2)
SELECT *, traffic_per_day = max(traffic_per_day) OVER (PARTITION BY year) AS is_peak,
       traffic_per_day = min(traffic_per_day) OVER (PARTITION BY year) AS is_off_peak FROM s
