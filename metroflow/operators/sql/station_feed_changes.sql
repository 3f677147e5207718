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
per_run AS (
  SELECT feed, run_date, station_id, station_name, line, external_code FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, run_date, station_id, line ORDER BY fetched_at, pos) AS rn FROM clean)
  WHERE rn = 1),
runs AS (
  SELECT feed, run_date, row_number() OVER (PARTITION BY feed ORDER BY run_date) AS run_no,
         lead(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS next_run_date
  FROM (SELECT DISTINCT feed, run_date FROM per_run)),
last AS (SELECT feed, max(run_no) AS last_no FROM runs GROUP BY feed HAVING max(run_no) >= 2),
new AS (SELECT p.* FROM per_run p JOIN runs USING (feed, run_date) JOIN last USING (feed) WHERE run_no = last_no),
old AS (SELECT p.* FROM per_run p JOIN runs USING (feed, run_date) JOIN last USING (feed) WHERE run_no = last_no - 1),
both_sides AS (
  SELECT coalesce(n.feed, o.feed) AS feed,
         CASE WHEN n.feed IS NOT NULL THEN n.station_id ELSE o.station_id END AS station_id,
         CASE WHEN n.feed IS NOT NULL THEN n.line ELSE o.line END AS line,
         CASE WHEN o.feed IS NULL THEN 'added' WHEN n.feed IS NULL THEN 'removed'
              WHEN o.station_name IS DISTINCT FROM n.station_name OR o.external_code IS DISTINCT FROM n.external_code
              THEN 'changed' END AS change,
         o.station_name AS old_name, n.station_name AS new_name
  FROM new n FULL OUTER JOIN old o
    ON n.feed = o.feed AND n.station_id IS NOT DISTINCT FROM o.station_id AND n.line IS NOT DISTINCT FROM o.line)
SELECT * FROM both_sides WHERE change IS NOT NULL
