-- Rows and cost whose invoice month differs from their UTC usage month.
SELECT billing_account_id, invoice.month AS invoice_month, strftime(usage_start_time AT TIME ZONE 'UTC', '%Y%m') AS usage_month, COUNT(*) AS rows,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS cost, MAX(export_time) AS max_export_time
FROM billing_export WHERE invoice.month <> strftime(usage_start_time AT TIME ZONE 'UTC', '%Y%m')
GROUP BY 1, 2, 3
