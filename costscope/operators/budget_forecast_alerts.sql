-- Forecast-basis thresholds reached by mtd / 19 * 31 for December 2026 (as of 2026-12-20).
WITH sc AS (
  SELECT budget, billing_account_id, amount_usd, len(projects) = 0 AS wide, p AS entry
  FROM (SELECT *, unnest(CASE WHEN len(projects) = 0 THEN [NULL::VARCHAR] ELSE list_distinct(projects) END) AS p FROM budgets)
), bd AS (
  SELECT s.budget, s.amount_usd, CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, SUM(CAST(cost AS DECIMAL(20,6))) AS spend
  FROM billing_export b JOIN sc s ON b.billing_account_id = s.billing_account_id
    AND (s.wide OR 'projects/' || b.project.number = s.entry)
  WHERE b.usage_start_time IS NOT NULL
  GROUP BY 1, 2, 3
), mtd AS (
  SELECT *, date_trunc('month', date)::DATE AS month,
         SUM(spend) OVER (PARTITION BY budget, date_trunc('month', date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
  FROM bd
), m AS (
  SELECT budget, SUM(spend) AS mtd FROM bd WHERE date >= DATE '2026-12-01' AND date < DATE '2026-12-20' GROUP BY 1
), th AS (
  SELECT DISTINCT budget, t.threshold_percent AS threshold
  FROM (SELECT budget, unnest(thresholds) AS t FROM budgets) WHERE t.spend_basis = 'FORECASTED_SPEND'
), b AS (
  SELECT b.budget, th.threshold, b.amount_usd, COALESCE(m.mtd, 0) AS mtd
  FROM budgets b JOIN th ON th.budget = b.budget LEFT JOIN m ON m.budget = b.budget
)
SELECT budget, threshold, CAST(ROUND(mtd, 2) AS DOUBLE) AS mtd_spend, CAST(ROUND(mtd * 31 / 19, 2) AS DOUBLE) AS forecast_usd,
       CAST(amount_usd AS DOUBLE) AS amount_usd
FROM b WHERE mtd * 31 >= threshold * amount_usd * 19
