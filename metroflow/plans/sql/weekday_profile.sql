WITH r AS (
  SELECT (isodow(service_date) - 1)::INTEGER AS weekday, direction, service_date, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL),
names(weekday, weekday_name) AS (VALUES (0, '월요일'), (1, '화요일'), (2, '수요일'), (3, '목요일'), (4, '금요일'), (5, '토요일'), (6, '일요일'))
SELECT r.weekday, names.weekday_name, direction, sum(total)::BIGINT AS riders, count(DISTINCT service_date)::BIGINT AS days,
       (sum(total) / count(DISTINCT service_date))::DOUBLE AS riders_per_day
FROM r LEFT JOIN names USING (weekday) GROUP BY 1, 2, 3
