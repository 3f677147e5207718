WITH kept AS (SELECT DISTINCT * FROM metro_hourly),
delivered AS (
  SELECT source_file, loaded_at, date_trunc('month', service_date)::DATE AS month, sum(coalesce(list_sum([h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24]), 0)::BIGINT) AS traffic
  FROM kept WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL GROUP BY 1, 2, 3),
loads AS (SELECT DISTINCT source_file, loaded_at FROM metro_hourly),
times AS (SELECT DISTINCT loaded_at AS t FROM loads),
in_force AS (SELECT t, source_file, max(loaded_at) AS loaded_at FROM times JOIN loads ON loaded_at <= t GROUP BY 1, 2),
started AS (SELECT month, min(loaded_at) AS start FROM delivered GROUP BY 1),
shown AS (SELECT t, month, sum(traffic) AS traffic FROM in_force JOIN delivered USING (source_file, loaded_at) GROUP BY 1, 2),
every AS (
  SELECT month, t AS known_from, coalesce(traffic, 0)::BIGINT AS traffic
  FROM started JOIN times ON t >= start LEFT JOIN shown USING (t, month)),
steps AS (SELECT *, traffic - lag(traffic) OVER (PARTITION BY month ORDER BY known_from) AS change FROM every)
SELECT month, known_from, traffic, change::BIGINT AS change FROM steps WHERE change IS NULL OR change <> 0
