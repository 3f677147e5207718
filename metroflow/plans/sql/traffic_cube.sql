WITH counted AS (
  SELECT year(service_date)::INT AS year, (isodow(service_date) - 1)::INT AS weekday, service_date, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, direction,
         CASE WHEN month(service_date) IN (3, 4, 5) THEN '봄' WHEN month(service_date) IN (6, 7, 8) THEN '여름'
              WHEN month(service_date) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season,
         coalesce(list_sum([h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24]), 0)::BIGINT AS total
  FROM metro_hourly WHERE direction IN ('승차', '하차'))
SELECT year, season, weekday, grouping(year) = 1 AS all_years, grouping(season) = 1 AS all_seasons, grouping(weekday) = 1 AS all_weekdays,
       coalesce(sum(total) FILTER (WHERE direction = '승차'), 0)::BIGINT AS boardings,
       coalesce(sum(total) FILTER (WHERE direction = '하차'), 0)::BIGINT AS alightings,
       count(DISTINCT service_date) AS days, count(DISTINCT skey) AS stations
FROM counted GROUP BY CUBE (year, season, weekday)
