WITH counted AS (
  SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
  WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL),
s AS (SELECT skey, [greatest(coalesce(sum(h05::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h06::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h07::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h08::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h09::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h10::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h11::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h12::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h13::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h14::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h15::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h16::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h17::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h18::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h19::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h20::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h21::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h22::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h23::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0), greatest(coalesce(sum(h24::DOUBLE) FILTER (WHERE direction = '승차'), 0.0), 0.0)] AS b, [greatest(coalesce(sum(h05::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h06::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h07::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h08::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h09::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h10::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h11::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h12::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h13::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h14::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h15::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h16::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h17::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h18::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h19::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h20::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h21::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h22::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h23::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0), greatest(coalesce(sum(h24::DOUBLE) FILTER (WHERE direction = '하차'), 0.0), 0.0)] AS a FROM counted GROUP BY skey),
t AS (SELECT *, list_sum(b) AS tb, list_sum(a) AS ta FROM s)
SELECT skey AS station_id,
       list_concat(list_transform(b, lambda x: CASE WHEN tb > 0 THEN x / tb ELSE 0.0 END),
                   list_transform(a, lambda x: CASE WHEN ta > 0 THEN x / ta ELSE 0.0 END)) AS profile
FROM t
