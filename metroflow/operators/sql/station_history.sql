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
r AS (SELECT p.*, runs.run_no, runs.next_run_date FROM per_run p JOIN runs USING (feed, run_date)),
s AS (
  SELECT *, CASE WHEN lag(run_no) OVER k IS NULL OR lag(run_no) OVER k <> run_no - 1
                   OR lag(station_name) OVER k IS DISTINCT FROM station_name
                   OR lag(external_code) OVER k IS DISTINCT FROM external_code THEN 1 ELSE 0 END AS starts
  FROM r WINDOW k AS (PARTITION BY feed, station_id, line ORDER BY run_no)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY feed, station_id, line ORDER BY run_no ROWS UNBOUNDED PRECEDING) AS version FROM s)
SELECT feed, station_id, line, arg_min_null(station_name, run_no) AS station_name, arg_min_null(external_code, run_no) AS external_code,
       min(run_date) AS valid_from, arg_max_null(next_run_date, run_no) AS valid_to
FROM v GROUP BY feed, station_id, line, version
