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
  FROM stations WHERE station_id IS NOT NULL AND line IS NOT NULL),
counted AS (
  SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
  WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL),
per AS (
  SELECT skey, u.s.slot AS slot, coalesce(sum(u.s.v), 0)::BIGINT AS riders
  FROM counted, UNNEST([{'slot': 5, 'v': h05}, {'slot': 6, 'v': h06}, {'slot': 7, 'v': h07}, {'slot': 8, 'v': h08}, {'slot': 9, 'v': h09}, {'slot': 10, 'v': h10}, {'slot': 11, 'v': h11}, {'slot': 12, 'v': h12}, {'slot': 13, 'v': h13}, {'slot': 14, 'v': h14}, {'slot': 15, 'v': h15}, {'slot': 16, 'v': h16}, {'slot': 17, 'v': h17}, {'slot': 18, 'v': h18}, {'slot': 19, 'v': h19}, {'slot': 20, 'v': h20}, {'slot': 21, 'v': h21}, {'slot': 22, 'v': h22}, {'slot': 23, 'v': h23}, {'slot': 24, 'v': h24}]) AS u(s)
  GROUP BY 1, 2)
SELECT m.line, p.slot::INTEGER AS slot, p.skey AS station_id, p.riders,
       CASE WHEN sum(p.riders) OVER (PARTITION BY m.line, p.slot) <> 0
            THEN p.riders / sum(p.riders) OVER (PARTITION BY m.line, p.slot) END::DOUBLE AS share
FROM per p JOIN members m ON m.station_id = p.skey
