-- Flat billing rows dated on or after 2026-12-02 UTC (30 days before 2027-01-01), open-ended.
SELECT usage_start_time, service.description AS service, sku.description AS sku,
       project.id AS project_id, project.number AS project_number, cost
FROM billing_export
WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
