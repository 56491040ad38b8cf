-- Spend per project and UTC month with the project's share of the month.
WITH g AS (
  SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, project.id AS project_id, SUM(CAST(cost AS DECIMAL(20,6))) AS s
  FROM billing_export WHERE usage_start_time IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, SUM(s) OVER (PARTITION BY month) AS tot FROM g)
SELECT month, project_id, CAST(ROUND(s, 2) AS DOUBLE) AS spend_usd,
       CASE WHEN tot = 0 THEN NULL ELSE ROUND(CAST(s AS DOUBLE) * 100 / CAST(tot AS DOUBLE), 2) END AS share_pct
FROM t
