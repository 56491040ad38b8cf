-- Flat billing rows: nested service, SKU and project lifted to columns.
SELECT usage_start_time, service.description AS service, sku.description AS sku,
       project.id AS project_id, project.number AS project_number, cost
FROM billing_export
