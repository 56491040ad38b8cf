-- Best hourly commitment for the 720 hours before 2027-01-01: every observed hourly spend, and 0, is tried.
WITH observed AS (
  SELECT billing_account_id, currency, date_trunc('hour', usage_start_time AT TIME ZONE 'UTC') AS hour,
         greatest(sum(cost::DECIMAL(20,6)), 0)::DOUBLE AS spend
  FROM billing_export
  WHERE service.description = 'Virtual Machines' AND cost_type = 'regular'
    AND usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND usage_start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
    AND NOT coalesce(list_contains([c.type for c in credits], 'COMMITTED_USAGE_DISCOUNT'), false)
  GROUP BY ALL
), tried AS (
  SELECT billing_account_id, currency, spend AS c FROM observed
  UNION SELECT billing_account_id, currency, 0 FROM observed
), outcomes AS (
  SELECT o.billing_account_id, o.currency, sum(o.spend) AS on_demand_cost, t.c AS commit_per_hour,
         sum(least(o.spend, t.c)) - 0.72::DOUBLE * 720 * t.c AS saving
  FROM observed o JOIN tried t USING (billing_account_id, currency)
  GROUP BY o.billing_account_id, o.currency, t.c
)
SELECT * FROM outcomes
QUALIFY row_number() OVER (PARTITION BY billing_account_id, currency ORDER BY saving DESC, commit_per_hour) = 1
