-- Per budget and day: day spend, month-to-date spend and percent of the amount.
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
)
SELECT budget, date, CAST(ROUND(spend, 2) AS DOUBLE) AS day_spend, CAST(ROUND(m, 2) AS DOUBLE) AS mtd_spend,
       ROUND(CAST(m AS DOUBLE) * 100 / CAST(amount_usd AS DOUBLE), 2) AS pct_of_amount
FROM mtd
