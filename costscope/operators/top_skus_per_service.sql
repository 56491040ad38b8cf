-- The three most expensive SKUs of each service over the lookback.
WITH g AS (
  SELECT service.description AS service, sku.description AS sku, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS total
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY service ORDER BY total DESC, sku ASC NULLS LAST) AS rank FROM g
)
SELECT service, CAST(rank AS BIGINT) AS rank, sku, CAST(total AS DOUBLE) AS total_cost_usd FROM r WHERE rank <= 3
