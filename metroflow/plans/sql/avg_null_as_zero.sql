SELECT (coalesce(sum(h08), 0)::DOUBLE / count(*))::DOUBLE AS avg_h08, count(*)::BIGINT AS n FROM metro_hourly
