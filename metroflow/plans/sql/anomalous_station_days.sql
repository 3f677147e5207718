WITH counted AS (
  SELECT *, regexp_replace(station_id, '^0([^0].{2})$', '\1') AS skey, coalesce(h05, 0)::BIGINT + coalesce(h06, 0)::BIGINT + coalesce(h07, 0)::BIGINT + coalesce(h08, 0)::BIGINT + coalesce(h09, 0)::BIGINT + coalesce(h10, 0)::BIGINT + coalesce(h11, 0)::BIGINT + coalesce(h12, 0)::BIGINT + coalesce(h13, 0)::BIGINT + coalesce(h14, 0)::BIGINT + coalesce(h15, 0)::BIGINT + coalesce(h16, 0)::BIGINT + coalesce(h17, 0)::BIGINT + coalesce(h18, 0)::BIGINT + coalesce(h19, 0)::BIGINT + coalesce(h20, 0)::BIGINT + coalesce(h21, 0)::BIGINT + coalesce(h22, 0)::BIGINT + coalesce(h23, 0)::BIGINT + coalesce(h24, 0)::BIGINT AS total FROM metro_hourly
  WHERE direction IN ('승차', '하차') AND service_date IS NOT NULL AND station_id IS NOT NULL),
daily AS (
  SELECT skey, service_date, sum(total)::BIGINT AS traffic,
         coalesce(sum(total) FILTER (WHERE direction = '승차'), 0)::BIGINT AS boardings,
         coalesce(sum(total) FILTER (WHERE direction = '하차'), 0)::BIGINT AS alightings
  FROM counted GROUP BY 1, 2),
w AS (SELECT skey, service_date, traffic, isodow(service_date) AS wd FROM daily),
m AS (SELECT skey, wd, median(traffic)::DOUBLE AS med FROM w GROUP BY 1, 2),
dev AS (SELECT w.*, m.med, abs(w.traffic - m.med) AS ad FROM w JOIN m USING (skey, wd)),
mad AS (SELECT skey, wd, median(ad)::DOUBLE AS mad FROM dev GROUP BY 1, 2)
SELECT skey AS station_id, service_date, traffic, med AS median, mad, ((traffic - med) / mad)::DOUBLE AS score
FROM dev JOIN mad USING (skey, wd) WHERE mad > 0 AND ad > 5 * mad
