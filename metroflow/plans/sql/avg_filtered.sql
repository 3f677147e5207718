SELECT avg(h08)::DOUBLE AS avg_h08, count(h08)::BIGINT AS n FROM metro_hourly WHERE direction = '승차'
