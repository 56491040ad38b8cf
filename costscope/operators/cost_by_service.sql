-- Top ten services of the lookback with their share of all lookback spend.
WITH g AS (
  SELECT service.description AS service, SUM(CAST(cost AS DECIMAL(20,6))) AS total
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1
), t AS (SELECT SUM(total) AS grand FROM g)
SELECT service, CAST(ROUND(total, 2) AS DOUBLE) AS total_cost_usd,
       CASE WHEN grand = 0 THEN NULL ELSE ROUND(CAST(total AS DOUBLE) * 100 / CAST(grand AS DOUBLE), 2) END
         AS cost_percentage
FROM g, t
ORDER BY ROUND(total, 2) DESC, service ASC NULLS LAST
LIMIT 10
