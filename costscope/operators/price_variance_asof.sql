-- Each usage line with the price its account paid for the SKU at the latest earlier instant.
WITH lines AS (
  SELECT billing_account_id, currency, project.id AS project_id, sku.id AS sku_id, usage.unit AS usage_unit,
         usage_start_time, usage.amount AS usage_amount, cost
  FROM billing_export WHERE cost_type = 'regular' AND cost > 0 AND usage.amount > 0
), prices AS (
  SELECT billing_account_id, currency, coalesce(sku_id, '-') AS s, coalesce(usage_unit, '-') AS u, usage_start_time AS at,
         SUM(cost) / SUM(usage_amount) AS price
  FROM lines GROUP BY ALL
)
SELECT l.billing_account_id, l.currency, l.project_id, l.sku_id, l.usage_unit, l.usage_start_time, l.usage_amount, l.cost,
       p.at AS previous_at, p.price AS previous_price, l.usage_amount * p.price AS expected_cost
FROM (SELECT *, coalesce(sku_id, '-') AS s, coalesce(usage_unit, '-') AS u FROM lines) l
ASOF LEFT JOIN prices p
  ON l.billing_account_id = p.billing_account_id AND l.currency = p.currency AND l.s = p.s AND l.u = p.u AND l.usage_start_time > p.at
