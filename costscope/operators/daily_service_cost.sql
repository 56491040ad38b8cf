-- Spend per UTC day and service over the lookback.
SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, service.description AS service, CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS daily_cost
FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
GROUP BY 1, 2
