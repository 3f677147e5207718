WITH daily AS (
  SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, service_date AS day, sum(coalesce(list_sum([h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24]), 0)::BIGINT)::BIGINT AS traffic
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL GROUP BY 1, 2),
entries AS (
  SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, regexp_replace(line, '^0+([0-9])', '\1') AS line, effective_date AS day, arg_max(serves, change_id) AS serves
  FROM line_changes WHERE station_id IS NOT NULL AND line IS NOT NULL AND effective_date IS NOT NULL AND serves IS NOT NULL
  GROUP BY 1, 2, 3),
states AS (
  SELECT d.skey, d.day, d.traffic, e.line, arg_max(e.serves, e.day) FILTER (WHERE e.day <= d.day) AS now, arg_min(e.serves, e.day) AS first
  FROM daily d JOIN entries e USING (skey) GROUP BY 1, 2, 3, 4),
served AS (SELECT * FROM states WHERE coalesce(now, NOT first))
SELECT s.line, date_trunc('month', d.day)::DATE AS month, sum(d.traffic)::BIGINT AS traffic
FROM daily d LEFT JOIN served s ON s.skey = d.skey AND s.day = d.day GROUP BY 1, 2
