-- Seven-day forecast from a least-squares line over the daily totals of 2026-12-02 .. 2026-12-31.
WITH d AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, CAST(SUM(CAST(cost AS DECIMAL(20,6))) AS DOUBLE) AS y FROM billing_export
  WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND usage_start_time < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  GROUP BY 1
), m AS (
  SELECT regr_slope(y, CAST(date - DATE '2026-12-02' AS DOUBLE)) AS b,
         regr_intercept(y, CAST(date - DATE '2026-12-02' AS DOUBLE)) AS a FROM d
)
SELECT CAST(g.date AS DATE) AS date, a + b * CAST(CAST(g.date AS DATE) - DATE '2026-12-02' AS DOUBLE) AS forecast_usd,
       b AS slope_per_day
FROM m, generate_series(DATE '2027-01-01', DATE '2027-01-07', INTERVAL 1 DAY) AS g(date)
