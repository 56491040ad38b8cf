-- A charge per billing row and one per credit, in the columns of the FOCUS format.
WITH charges AS (
  SELECT *, false AS credit, cost AS amount FROM billing_export
  UNION ALL
  SELECT * EXCLUDE (c), true AS credit, c.amount AS amount FROM (SELECT *, unnest(credits) AS c FROM billing_export)
), named AS (
  SELECT *, CASE WHEN credit THEN 'Credit' WHEN cost_type = 'regular' THEN 'Usage' WHEN cost_type = 'tax' THEN 'Tax' ELSE 'Adjustment' END AS category
  FROM charges
)
SELECT billing_account_id AS BillingAccountId, currency AS BillingCurrency, CAST(strptime(invoice.month || '01', '%Y%m%d') AS DATE) AS BillingPeriodStart,
       usage_start_time AS ChargePeriodStart, usage_end_time AS ChargePeriodEnd, category AS ChargeCategory, coalesce(amount, 0) AS BilledCost,
       project.id AS SubAccountId, service.description AS ServiceName, sku.id AS SkuId, location.region AS RegionId,
       resource.global_name AS ResourceId, CASE WHEN category = 'Usage' THEN usage.amount END AS ConsumedQuantity,
       CASE WHEN category = 'Usage' THEN usage.unit END AS ConsumedUnit,
       list_transform(list_sort(list_distinct([x.key FOR x IN labels])),
                      lambda k: {'key': k, 'value': list_min([x.value FOR x IN labels IF x.key = k])}) AS Tags
FROM named
