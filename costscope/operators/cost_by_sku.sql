-- Top twenty (service, SKU) pairs of the lookback, ranked overall.
SELECT service.description AS service, sku.description AS sku,
       CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS total_cost_usd
FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
GROUP BY 1, 2
ORDER BY ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) DESC, service ASC NULLS LAST, sku ASC NULLS LAST
LIMIT 20
