-- First day each actual-spend threshold of a budget was reached, per month.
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
), th AS (
  SELECT DISTINCT budget, t.threshold_percent AS threshold
  FROM (SELECT budget, unnest(thresholds) AS t FROM budgets) WHERE t.spend_basis = 'CURRENT_SPEND' AND t.threshold_percent IS NOT NULL
), hit AS (
  SELECT m.budget, m.month, th.threshold, m.date, m.m, m.amount_usd,
         row_number() OVER (PARTITION BY m.budget, m.month, th.threshold ORDER BY m.date) AS rn
  FROM mtd m JOIN th ON th.budget = m.budget WHERE m.m >= th.threshold * m.amount_usd
)
SELECT budget, month, threshold, date AS crossed_on, CAST(ROUND(m, 2) AS DOUBLE) AS spend_usd,
       CAST(amount_usd AS DOUBLE) AS amount_usd
FROM hit WHERE rn = 1
