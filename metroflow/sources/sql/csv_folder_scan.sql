SELECT source_file, count(*)::BIGINT AS lines, max(line) FILTER (WHERE line_no = 1) AS header,
       min(arrived_at) AS arrived_at
FROM metro_raw_lines
WHERE regexp_extract(source_file, '[^/]*$', 0) LIKE '%.csv'
  AND NOT contains(regexp_extract(source_file, '[^/]*$', 0), '_clean')
GROUP BY source_file
