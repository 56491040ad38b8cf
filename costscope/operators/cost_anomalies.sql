-- The ten service-days of the lookback with |z| > 2, highest rounded z first.
WITH daily AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, service.description AS service, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS dc
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1, 2
),
stats AS (SELECT service, AVG(dc) AS m, STDDEV_SAMP(CAST(dc AS DOUBLE)) AS sd FROM daily GROUP BY service),
z AS (
  SELECT d.date, d.service, CAST(d.dc AS DOUBLE) AS daily_cost, s.m AS avg_cost,
         (CAST(d.dc AS DOUBLE) - s.m) / NULLIF(s.sd, 0) AS z_score
  FROM daily d JOIN stats s ON d.service = s.service
)
SELECT date, service, daily_cost, ROUND(avg_cost, 2) + 0.0 AS avg_cost, ROUND(z_score, 2) + 0.0 AS z_score
FROM z WHERE ABS(z_score) > 2
ORDER BY ROUND(z_score, 2) DESC, date, service
LIMIT 10
