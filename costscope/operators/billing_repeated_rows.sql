-- Billing lines occurring more than once, identical in every column, with their copy count.
SELECT billing_account_id, project.id AS project_id, sku.id AS sku_id, usage_start_time, export_time, cost,
       COUNT(*) AS copies
FROM billing_export
GROUP BY billing_account_id, service, sku, usage_start_time, usage_end_time, project, labels, location, resource, export_time, cost, currency, currency_conversion_rate, usage, credits, invoice, cost_type
HAVING COUNT(*) > 1
