-- Monthly spend of projects that no budget covers.
WITH r AS (
  SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, billing_account_id, project.id AS project_id,
         project.number AS project_number, CAST(cost AS DECIMAL(20,6)) AS c
  FROM billing_export b
  WHERE usage_start_time IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM budgets g WHERE g.billing_account_id = b.billing_account_id
      AND (len(g.projects) = 0 OR list_contains(g.projects, 'projects/' || b.project.number)))
)
SELECT month, billing_account_id, project_id, project_number, CAST(ROUND(SUM(c), 2) AS DOUBLE) AS spend_usd
FROM r GROUP BY 1, 2, 3, 4
