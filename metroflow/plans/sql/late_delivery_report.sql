WITH d AS (
  SELECT source_file, loaded_at, count(*)::BIGINT AS rows, date_trunc('month', min(service_date))::DATE AS data_month
  FROM metro_hourly GROUP BY 1, 2)
SELECT source_file, loaded_at, rows, data_month,
       date_diff('day', (data_month + INTERVAL 1 MONTH)::DATE, (loaded_at AT TIME ZONE 'UTC')::DATE)::INTEGER AS delay_days,
       loaded_at > min(loaded_at) OVER (PARTITION BY source_file) AS is_resend
FROM d
