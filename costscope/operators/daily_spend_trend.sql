-- Spend per UTC day over the lookback, oldest first.
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS daily_cost_usd
FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
GROUP BY 1 ORDER BY 1
