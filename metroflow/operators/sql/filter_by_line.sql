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
members AS (
  SELECT DISTINCT station_id, regexp_replace(line, '^0+([0-9])', '\1') AS line
  FROM stations WHERE station_id IS NOT NULL AND line IS NOT NULL)
SELECT service_date, weekday, station_id, station_name, direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, h24, source_file, loaded_at FROM metro_hourly
WHERE regexp_replace(station_id, '^0([^0].{2})$', '\1') IN (SELECT station_id FROM members WHERE line = '1호선')
