WITH p AS (
  SELECT page_id, feed, fetched_at, start_index, (fetched_at AT TIME ZONE 'UTC')::DATE AS run_date, body,
         json_valid(body) AS parsed,
         CASE WHEN json_valid(body)
               AND json_type(json_extract(body, '$.SearchSTNBySubwayLineInfo.row')) = 'ARRAY'
              THEN json_array_length(json_extract(body, '$.SearchSTNBySubwayLineInfo.row')) END AS n_rows,
         CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.RESULT.CODE'),
                                                  json_extract_string(body, '$.SearchSTNBySubwayLineInfo.RESULT.CODE')) END AS code
  FROM station_pages),
stops AS (SELECT feed, run_date, min(fetched_at) FILTER (WHERE n_rows IS NULL) AS first_stop FROM p GROUP BY 1, 2),
j AS (SELECT p.*, s.first_stop FROM p JOIN stops s USING (feed, run_date))
SELECT feed, run_date, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE first_stop IS NULL OR fetched_at < first_stop)::BIGINT AS kept_pages,
       coalesce(sum(n_rows) FILTER (WHERE first_stop IS NULL OR fetched_at < first_stop), 0)::BIGINT AS rows,
       coalesce(max(CASE WHEN NOT parsed THEN 'unparseable' WHEN upper(code) LIKE 'ERROR%' THEN 'error_page'
                         ELSE 'end_page' END) FILTER (WHERE fetched_at = first_stop), 'no_end_page') AS "end"
FROM j GROUP BY feed, run_date
