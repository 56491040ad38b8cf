-- Daily cost per usage unit for each SKU, regular rows with usage only.
WITH g AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, sku.id AS sku_id, usage.unit AS usage_unit, SUM(CAST(cost AS DECIMAL(20,6))) AS c, SUM(usage.amount) AS ua,
         MIN(currency) AS cmin, MAX(currency) AS cmax
  FROM billing_export
  WHERE cost_type = 'regular' AND usage IS NOT NULL AND usage_start_time IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT date, sku_id, usage_unit, CASE WHEN cmin = cmax THEN cmin END AS currency, CAST(c AS DOUBLE) AS cost,
       ua AS usage_amount, CASE WHEN ua = 0 THEN NULL ELSE CAST(c AS DOUBLE) / ua END AS unit_cost
FROM g
