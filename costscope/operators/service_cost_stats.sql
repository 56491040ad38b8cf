-- Mean and sample deviation of each service's rounded daily cost over the lookback.
WITH daily AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, service.description AS service, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS dc
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1, 2
)
SELECT service, COUNT(*) AS days, AVG(dc) AS avg_cost, STDDEV_SAMP(CAST(dc AS DOUBLE)) AS stddev_cost
FROM daily GROUP BY service
