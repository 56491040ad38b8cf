-- Lookback spend per location and country, with zonal and total row counts.
SELECT location.location AS location, location.country AS country, CAST(ROUND(SUM(CAST(cost AS DECIMAL(20,6))), 2) AS DOUBLE) AS cost,
       COUNT(location.zone) AS zonal_rows, COUNT(*) AS rows
FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
GROUP BY 1, 2
