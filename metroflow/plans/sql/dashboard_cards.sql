WITH p AS (
  SELECT page_id, feed, fetched_at, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date,
         CASE WHEN json_valid(body)
               AND json_type(json_extract(body, '$.SearchSTNBySubwayLineInfo.row')) = 'ARRAY'
              THEN from_json(json_extract(body, '$.SearchSTNBySubwayLineInfo.row'),
                             '[{"STATION_CD": "VARCHAR", "STATION_NM": "VARCHAR", "LINE_NUM": "VARCHAR", "FR_CODE": "VARCHAR"}]')
         END AS rows
  FROM station_pages),
stops AS (SELECT feed, run_date, min(fetched_at) FILTER (WHERE rows IS NULL) AS first_stop FROM p GROUP BY 1, 2),
kept AS (SELECT p.* FROM p JOIN stops USING (feed, run_date) WHERE first_stop IS NULL OR fetched_at < first_stop),
flat AS (SELECT feed, run_date, fetched_at, page_id, t.i AS pos, rows[t.i] AS r
         FROM kept, UNNEST(range(1, len(rows) + 1)) AS t(i)),
clean AS (
  SELECT feed, run_date, fetched_at, pos,
         regexp_replace(nullif(r.STATION_CD, ''), '^0([^0].{2})$', '\1') AS station_id,
         nullif(r.STATION_NM, '') AS station_name, nullif(r.LINE_NUM, '') AS line,
         nullif(r.FR_CODE, '') AS external_code
  FROM flat),
latest AS (SELECT feed, max(run_date) AS run_date FROM clean GROUP BY feed),
cur AS (SELECT c.* FROM clean c JOIN latest USING (feed, run_date)),
stations AS (
  SELECT feed, station_id, station_name, line, external_code FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, station_id, line ORDER BY fetched_at, pos) AS rn FROM cur)
  WHERE rn = 1),
members AS (SELECT DISTINCT station_id AS skey, regexp_replace(line, '^0+([0-9])', '\1') AS line
            FROM stations WHERE station_id IS NOT NULL AND line IS NOT NULL),
r AS (SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, year(service_date)::INTEGER AS of_year, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
      WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL),
l AS (SELECT r.*, 'all' AS line FROM r UNION ALL SELECT r.*, members.line FROM r JOIN members USING (skey)),
y AS (SELECT *, of_year AS year FROM l UNION ALL SELECT *, NULL FROM l WHERE of_year BETWEEN 2008 AND 2021),
c AS (SELECT year, line, sum(total)::BIGINT AS traffic, avg(total) FILTER (WHERE direction = '승차')::DOUBLE AS b,
             avg(total) FILTER (WHERE direction = '하차')::DOUBLE AS a, [coalesce(sum(h05), 0), coalesce(sum(h06), 0), coalesce(sum(h07), 0), coalesce(sum(h08), 0), coalesce(sum(h09), 0), coalesce(sum(h10), 0), coalesce(sum(h11), 0), coalesce(sum(h12), 0), coalesce(sum(h13), 0), coalesce(sum(h14), 0), coalesce(sum(h15), 0), coalesce(sum(h16), 0), coalesce(sum(h17), 0), coalesce(sum(h18), 0), coalesce(sum(h19), 0), coalesce(sum(h20), 0), coalesce(sum(h21), 0), coalesce(sum(h22), 0), coalesce(sum(h23), 0), coalesce(sum(h24), 0)] AS s
      FROM y GROUP BY 1, 2)
SELECT c.year, c.line, c.traffic, c.b AS avg_boarding_total, c.a AS avg_alighting_total,
       (list_position(c.s, list_max(c.s)) + 4)::INTEGER AS busiest_slot,
       (100.0 * (c.traffic - p.traffic) / nullif(p.traffic, 0))::DOUBLE AS traffic_change,
       (100.0 * (c.b - p.b) / nullif(p.b, 0))::DOUBLE AS avg_boarding_change,
       (100.0 * (c.a - p.a) / nullif(p.a, 0))::DOUBLE AS avg_alighting_change
FROM c LEFT JOIN c p ON p.line = c.line AND p.year = c.year - 1
