-- Monthly change in spend per SKU by quantity, price and everything else.
WITH m AS (
  SELECT date_trunc('month', usage_start_time AT TIME ZONE 'UTC')::DATE AS month, currency, sku.id AS sku_id, usage.unit AS usage_unit,
         sum(cost::DECIMAL(20,6))::DOUBLE AS cost,
         sum(cost::DECIMAL(20,6)) FILTER (cost_type = 'regular')::DOUBLE AS rc,
         sum(usage.amount) FILTER (cost_type = 'regular') AS q
  FROM billing_export GROUP BY ALL
), months AS (SELECT DISTINCT month, (month - INTERVAL 1 MONTH)::DATE AS before FROM m
), pairs AS (
  SELECT a.month, a.before FROM months a JOIN months b ON a.before = b.month
), keys AS (
  SELECT DISTINCT p.month, p.before, m.currency, m.sku_id, m.usage_unit FROM pairs p JOIN m ON m.month IN (p.month, p.before)
), effects AS (
  SELECT k.month, k.currency, k.sku_id, k.usage_unit, coalesce(b.cost, 0) AS prev_cost, coalesce(a.cost, 0) AS cost,
         CASE WHEN a.q > 0 AND b.q > 0 THEN (a.q - b.q) * (b.rc / b.q) ELSE 0 END AS qe,
         CASE WHEN a.q > 0 AND b.q > 0 THEN (a.rc / a.q - b.rc / b.q) * a.q ELSE 0 END AS pe
  FROM keys k
  LEFT JOIN m a ON a.month = k.month AND a.currency = k.currency AND a.sku_id IS NOT DISTINCT FROM k.sku_id AND a.usage_unit IS NOT DISTINCT FROM k.usage_unit
  LEFT JOIN m b ON b.month = k.before AND b.currency = k.currency AND b.sku_id IS NOT DISTINCT FROM k.sku_id AND b.usage_unit IS NOT DISTINCT FROM k.usage_unit
)
SELECT month, currency, sku_id, usage_unit, round(prev_cost, 6) AS prev_cost, round(cost, 6) AS cost,
       round(qe, 6) AS quantity_effect, round(pe, 6) AS price_effect, round(cost - prev_cost - qe - pe, 6) AS other_effect
FROM effects
