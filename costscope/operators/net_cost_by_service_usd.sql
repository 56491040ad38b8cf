-- Lookback gross, credits and net per service, converted to US dollars.
WITH r AS (
  SELECT service.description AS service, cost / currency_conversion_rate AS g,
         COALESCE(list_sum(list_transform(credits, lambda x: COALESCE(x.amount, 0.0))), 0.0) / currency_conversion_rate AS cr
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
)
SELECT service, SUM(g) AS gross_usd, SUM(cr) AS credits_usd, SUM(g) + SUM(cr) AS net_usd
FROM r GROUP BY 1 ORDER BY net_usd DESC, service ASC NULLS LAST
