-- Lookback spend per label key and trimmed, lower-cased label value; a pair counts once per row.
WITH r AS (
  SELECT row_number() OVER () AS rid, CAST(cost AS DECIMAL(20,6)) AS c, labels FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00'
), p AS (
  SELECT DISTINCT rid, c, l.key AS label_key, lower(trim(l.value)) AS label_value
  FROM (SELECT rid, c, unnest(labels) AS l FROM r)
)
SELECT label_key, label_value, CAST(ROUND(SUM(c), 2) AS DOUBLE) AS cost, COUNT(*) AS rows
FROM p GROUP BY 1, 2
