-- Spend and rows per UTC week (Monday start) over the whole export.
SELECT date_trunc('week', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS week_start, CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS weekly_cost_usd,
       COUNT(*) AS rows
FROM billing_export WHERE usage_start_time IS NOT NULL
GROUP BY 1 ORDER BY 1
