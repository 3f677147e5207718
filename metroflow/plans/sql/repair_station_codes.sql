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
f AS (SELECT *, regexp_replace(nullif(station_id, ''), '^0([^0].{2})$', '\1') AS code, lower(strip_accents(nullif(regexp_replace(station_name, '^[\s\x0b\x{3000}]+|[\s\x0b\x{3000}]+$', '', 'g'), ''))) AS name
      FROM metro_hourly),
pairs AS (SELECT code, name FROM f UNION
          SELECT station_id, lower(strip_accents(nullif(regexp_replace(station_name, '^[\s\x0b\x{3000}]+|[\s\x0b\x{3000}]+$', '', 'g'), ''))) FROM stations),
k AS (SELECT name, count(DISTINCT code) AS codes, min(code) AS code FROM pairs
      WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY 1)
SELECT f.service_date, f.weekday, CASE WHEN f.code IS NOT NULL THEN f.code WHEN k.codes = 1 THEN k.code END AS station_id, f.station_name, f.direction, f.h05, f.h06, f.h07, f.h08, f.h09, f.h10, f.h11, f.h12, f.h13, f.h14, f.h15, f.h16, f.h17, f.h18, f.h19, f.h20, f.h21, f.h22, f.h23, f.h24, f.source_file, f.loaded_at,
       CASE WHEN f.code IS NOT NULL THEN 'row' WHEN k.codes = 1 THEN 'name' WHEN k.codes > 1 THEN 'ambiguous' ELSE 'unknown' END AS code_from
FROM f LEFT JOIN k USING (name)
