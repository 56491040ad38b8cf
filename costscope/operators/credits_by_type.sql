-- Credit amounts and counts per UTC month, credit type and credit name.
WITH r AS (SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, unnest(credits) AS cr FROM billing_export WHERE usage_start_time IS NOT NULL)
SELECT month, cr.type AS type, cr.name AS name, CAST(ROUND(SUM(CAST(cr.amount AS DECIMAL(20,6))), 2) AS DOUBLE) AS amount,
       COUNT(*) AS credits
FROM r GROUP BY 1, 2, 3
