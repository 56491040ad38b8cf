-- Project-service days of the lookback with |z| > 2 against the pair's own baseline.
WITH daily AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, project.id AS project_id, service.description AS service, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS dc
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1, 2, 3
), f AS (SELECT * FROM daily WHERE project_id IS NOT NULL AND service IS NOT NULL),
s AS (
  SELECT *, AVG(dc) OVER w AS m, STDDEV_SAMP(CAST(dc AS DOUBLE)) OVER w AS sd
  FROM f WINDOW w AS (PARTITION BY project_id, service)
), z AS (SELECT *, (CAST(dc AS DOUBLE) - m) / NULLIF(sd, 0) AS zz FROM s)
SELECT date, project_id, service, CAST(dc AS DOUBLE) AS daily_cost, ROUND(m, 2) + 0.0 AS avg_cost,
       ROUND(zz, 2) + 0.0 AS z_score
FROM z WHERE ABS(zz) > 2
