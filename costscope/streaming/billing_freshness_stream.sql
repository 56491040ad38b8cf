-- Billing rows and their delays per account and hour of export, with the silent hours before each.
WITH hours AS (
  SELECT billing_account_id, date_trunc('hour', export_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, COUNT(*) AS rows,
         AVG(epoch_us(export_time) / 3.6e9 - epoch_us(usage_end_time) / 3.6e9) AS avg_delay_hours,
         MAX(epoch_us(export_time) / 3.6e9 - epoch_us(usage_end_time) / 3.6e9) AS max_delay_hours
  FROM billing_export GROUP BY 1, 2
)
SELECT *, date_diff('hour', lag(hour) OVER (PARTITION BY billing_account_id ORDER BY hour), hour) - 1 AS silent_hours FROM hours
