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
      WHERE code IS NOT NULL AND name IS NOT NULL GROUP BY 1),
last_rows AS (SELECT DISTINCT * FROM metro_hourly m WHERE loaded_at = (SELECT max(loaded_at) FROM metro_hourly x WHERE x.source_file = m.source_file)),
named AS (
  SELECT *, regexp_replace(nullif(station_id, ''), '^0([^0].{2})$', '\1') AS own, nullif(regexp_replace(station_name, '^[\s\x0b\x{3000}]+|[\s\x0b\x{3000}]+$', '', 'g'), '') AS trimmed FROM last_rows),
coded AS (
  SELECT n.*, coalesce(own, CASE WHEN k.codes = 1 THEN k.code END) AS found
  FROM named n LEFT JOIN k ON k.name = lower(strip_accents(n.trimmed)))
SELECT found AS station_id, service_date, direction, min(trimmed) AS station_name, (isodow(service_date) - 1)::INT AS weekday,
       sum(h05)::BIGINT AS h05, sum(h06)::BIGINT AS h06, sum(h07)::BIGINT AS h07, sum(h08)::BIGINT AS h08, sum(h09)::BIGINT AS h09, sum(h10)::BIGINT AS h10, sum(h11)::BIGINT AS h11, sum(h12)::BIGINT AS h12, sum(h13)::BIGINT AS h13, sum(h14)::BIGINT AS h14, sum(h15)::BIGINT AS h15, sum(h16)::BIGINT AS h16, sum(h17)::BIGINT AS h17, sum(h18)::BIGINT AS h18, sum(h19)::BIGINT AS h19, sum(h20)::BIGINT AS h20, sum(h21)::BIGINT AS h21, sum(h22)::BIGINT AS h22, sum(h23)::BIGINT AS h23, sum(h24)::BIGINT AS h24, count(DISTINCT source_file) AS files
FROM coded WHERE found IS NOT NULL AND service_date IS NOT NULL AND direction IN ('승차', '하차') GROUP BY 1, 2, 3
