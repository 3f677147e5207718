WITH daily AS (
  SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, service_date AS day, sum(coalesce(list_sum([h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24]), 0)::BIGINT)::BIGINT AS traffic
  FROM metro_hourly WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2),
entries AS (
  SELECT regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, regexp_replace(line, '^0+([0-9])', '\1') AS line, effective_date AS day, arg_max(serves, change_id) AS serves
  FROM line_changes WHERE station_id IS NOT NULL AND line IS NOT NULL AND effective_date IS NOT NULL AND serves IS NOT NULL
  GROUP BY 1, 2, 3),
changed AS (SELECT *, lag(serves) OVER (PARTITION BY skey, line ORDER BY day) AS before FROM entries),
openings AS (SELECT skey, line, day AS opened FROM changed WHERE serves AND coalesce(NOT before, true)),
sums AS (
  SELECT o.opened, d.skey,
         sum(traffic) FILTER (WHERE d.day < opened) AS b, count(*) FILTER (WHERE d.day < opened) AS bn,
         sum(traffic) FILTER (WHERE d.day >= opened) AS a, count(*) FILTER (WHERE d.day >= opened) AS an
  FROM (SELECT DISTINCT opened FROM openings) o JOIN daily d ON d.day BETWEEN opened - 365 AND opened + 364 GROUP BY 1, 2),
both_years AS (SELECT * FROM sums WHERE bn > 0 AND an > 0),
means AS (
  SELECT o.skey AS station_id, o.line, o.opened AS opened_on, any_value(s.b / s.bn) AS before, any_value(s.a / s.an) AS after,
         sum(x.b) / sum(x.bn) AS others_before, sum(x.a) / sum(x.an) AS others_after
  FROM openings o JOIN both_years s USING (skey, opened) LEFT JOIN both_years x ON x.opened = o.opened AND x.skey <> o.skey
  GROUP BY 1, 2, 3)
SELECT *, after - before * others_after / nullif(others_before, 0) AS effect FROM means
