SELECT service_date, quarter(service_date)::INTEGER AS quarter, CAST(year(service_date) AS VARCHAR) || '년 ' || CAST(quarter(service_date) AS VARCHAR) || '분기' AS year_quarter, CASE WHEN month(service_date) IN (3, 4, 5) THEN '봄' WHEN month(service_date) IN (6, 7, 8) THEN '여름' WHEN month(service_date) IN (9, 10, 11) THEN '가을' ELSE '겨울' END AS season, (isodow(service_date) - 1)::INTEGER AS weekday FROM (SELECT DISTINCT service_date FROM metro_hourly)
