-- Cost, credits and net per account, invoice month, currency and cost type.
WITH g AS (
  SELECT billing_account_id, invoice.month AS invoice_month, currency, cost_type,
         SUM(CAST(cost AS DECIMAL(20,6))) AS c, SUM(COALESCE(list_sum(list_transform(credits, lambda x: COALESCE(CAST(x.amount AS DECIMAL(20,6)), 0))), 0)) AS cr, COUNT(*) AS rows
  FROM billing_export GROUP BY 1, 2, 3, 4
)
SELECT billing_account_id, invoice_month, currency, cost_type, CAST(ROUND(c, 2) AS DOUBLE) AS cost,
       CAST(ROUND(cr, 2) AS DOUBLE) AS credits, CAST(ROUND(c + cr, 2) AS DOUBLE) AS net, rows
FROM g
