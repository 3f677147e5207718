-- Exact half-away-from-zero rounding of sum/count in integer arithmetic.
SELECT CASE WHEN count(h08) > 0 THEN
         sign(sum(h08)) * ((abs(sum(h08)::HUGEINT) * 200 + count(h08)) // (2 * count(h08)))::DOUBLE / 100
       END AS avg_h08
FROM metro_hourly
