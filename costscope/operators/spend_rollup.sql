-- Lookback spend by account, project, service and SKU with the subtotals of every level.
WITH r AS (
  SELECT billing_account_id, project.id AS project_id, service.description AS service, sku.description AS sku,
         CAST(cost AS DECIMAL(20,6)) AS cost
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
), g AS (
  SELECT 4 - (GROUPING(billing_account_id) + GROUPING(project_id) + GROUPING(service) + GROUPING(sku)) AS level,
         billing_account_id, project_id, service, sku, coalesce(SUM(cost), 0) AS cost, COUNT(*) AS n
  FROM r GROUP BY ROLLUP (billing_account_id, project_id, service, sku)
)
SELECT CAST(g.level AS INTEGER) AS level, g.billing_account_id, g.project_id, g.service, g.sku, CAST(ROUND(g.cost, 2) AS DOUBLE) AS cost,
       ROUND(100 * CAST(g.cost AS DOUBLE) / NULLIF(CAST(p.cost AS DOUBLE), 0), 2) + 0.0 AS percent_of_parent, g.n AS rows
FROM g LEFT JOIN g p
  ON p.level = g.level - 1
 AND (g.level < 2 OR p.billing_account_id IS NOT DISTINCT FROM g.billing_account_id)
 AND (g.level < 3 OR p.project_id IS NOT DISTINCT FROM g.project_id)
 AND (g.level < 4 OR p.service IS NOT DISTINCT FROM g.service)
