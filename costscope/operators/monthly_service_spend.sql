-- Spend per service and UTC month with the previous calendar month's spend and the change.
WITH g AS (
  SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, service.description AS service, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS s
  FROM billing_export WHERE usage_start_time IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, a.service, CAST(a.s AS DOUBLE) AS spend_usd, CAST(b.s AS DOUBLE) AS prev_spend_usd,
       CASE WHEN b.s IS NULL OR b.s = 0 THEN NULL
            ELSE ROUND(CAST(a.s - b.s AS DOUBLE) * 100 / CAST(b.s AS DOUBLE), 2) END AS change_pct
FROM g a LEFT JOIN g b
  ON b.service IS NOT DISTINCT FROM a.service AND b.month = (a.month - INTERVAL 1 MONTH)::DATE
