-- Per UTC usage date, rows exported more than 24 hours after usage ended.
WITH r AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, CAST(cost AS DECIMAL(20,6)) AS c, epoch_us(export_time) - epoch_us(usage_end_time) AS delay
  FROM billing_export WHERE usage_start_time IS NOT NULL
)
SELECT usage_date, COUNT(*) AS rows, COUNT(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       CAST(ROUND(COALESCE(SUM(c) FILTER (WHERE delay > 86400000000), 0), 2) AS DOUBLE) AS late_cost,
       MAX(delay / 3600000000.0) AS max_delay_hours
FROM r GROUP BY 1
