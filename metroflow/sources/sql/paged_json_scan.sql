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
         FROM kept, UNNEST(range(1, len(rows) + 1)) AS t(i))
SELECT feed, run_date, page_id, pos::INTEGER AS pos, r.STATION_CD AS STATION_CD, r.STATION_NM AS STATION_NM,
       r.LINE_NUM AS LINE_NUM, r.FR_CODE AS FR_CODE
FROM flat
