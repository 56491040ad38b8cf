-- Rows and distinct SKU ids per project and UTC month (exact count).
SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, project.id AS project_id, COUNT(*) AS rows, COUNT(DISTINCT sku.id) AS skus_estimate
FROM billing_export WHERE usage_start_time IS NOT NULL
GROUP BY 1, 2
