-- Lookback spend per service inside and outside New York business hours.
WITH r AS (
  SELECT service.description AS service, CAST(cost AS DECIMAL(20,6)) AS c, usage_start_time AT TIME ZONE 'America/New_York' AS lt
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
), f AS (
  SELECT service, c, COALESCE(isodow(lt) BETWEEN 1 AND 5 AND hour(lt) BETWEEN 8 AND 17, false) AS inh FROM r
), g AS (
  SELECT service, COALESCE(SUM(CASE WHEN inh THEN c END), 0) AS i, COALESCE(SUM(CASE WHEN NOT inh THEN c END), 0) AS o
  FROM f GROUP BY 1
)
SELECT service, CAST(ROUND(i, 2) AS DOUBLE) AS in_hours_cost, CAST(ROUND(o, 2) AS DOUBLE) AS off_hours_cost,
       CASE WHEN i + o = 0 THEN NULL ELSE ROUND(CAST(i AS DOUBLE) * 100 / CAST(i + o AS DOUBLE), 2) END AS in_hours_pct
FROM g
