WITH content AS (
  SELECT source_file, list(line ORDER BY line_no) AS c, min(arrived_at) AS a FROM metro_raw_lines GROUP BY 1),
g AS (SELECT c, min(source_file) AS group_first, count(*)::INTEGER AS group_size, min(a) AS first_arrival
      FROM content GROUP BY c HAVING count(*) >= 2)
SELECT source_file, group_first, group_size, first_arrival FROM content JOIN g USING (c)
