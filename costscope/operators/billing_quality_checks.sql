-- Rows failing each billing data quality rule, with the total row count.
WITH t AS (SELECT COUNT(*) AS total FROM billing_export),
d AS (SELECT COUNT(*) AS n FROM (SELECT DISTINCT * FROM billing_export)),
c AS (
  SELECT
    COUNT(*) FILTER (WHERE project IS NULL) AS null_project,
    COUNT(*) FILTER (WHERE service.description IS NULL) AS null_service_description,
    COUNT(*) FILTER (WHERE usage_end_time < usage_start_time) AS end_before_start,
    COUNT(*) FILTER (WHERE usage_start_time > export_time) AS usage_after_export,
    COUNT(*) FILTER (WHERE invoice.month <> strftime(usage_start_time AT TIME ZONE 'UTC', '%Y%m')) AS invoice_month_mismatch,
    COUNT(*) FILTER (WHERE cost_type = 'regular' AND cost < 0) AS negative_regular_cost
  FROM billing_export
)
SELECT 'null_project' AS "check", null_project AS failing, total FROM c, t
UNION ALL SELECT 'null_service_description', null_service_description, total FROM c, t
UNION ALL SELECT 'end_before_start', end_before_start, total FROM c, t
UNION ALL SELECT 'usage_after_export', usage_after_export, total FROM c, t
UNION ALL SELECT 'invoice_month_mismatch', invoice_month_mismatch, total FROM c, t
UNION ALL SELECT 'negative_regular_cost', negative_regular_cost, total FROM c, t
UNION ALL SELECT 'repeated_row', total - n, total FROM d, t
