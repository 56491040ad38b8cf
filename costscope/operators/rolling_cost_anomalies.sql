-- Service-days over the whole export with |z| > 3 against the 28 dates before them.
WITH daily AS (
  SELECT CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE) AS date, service.description AS service, ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS dc
  FROM billing_export WHERE usage_start_time IS NOT NULL AND service.description IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *,
    COUNT(*) OVER r AS base_days, AVG(dc) OVER r AS m, STDDEV_SAMP(CAST(dc AS DOUBLE)) OVER r AS sd
  FROM (SELECT *, (date - DATE '1970-01-01') AS dn FROM daily)
  WINDOW r AS (PARTITION BY service ORDER BY dn RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
), z AS (SELECT *, (CAST(dc AS DOUBLE) - m) / NULLIF(sd, 0) AS zz FROM w)
SELECT date, service, CAST(dc AS DOUBLE) AS daily_cost, ROUND(m, 2) + 0.0 AS base_mean,
       CAST(base_days AS BIGINT) AS base_days, ROUND(zz, 2) + 0.0 AS z_score
FROM z WHERE base_days >= 7 AND ABS(zz) > 3
