-- Share of spend per project and UTC month carrying a non-empty team label.
WITH r AS (
  SELECT date_trunc('month', CAST(usage_start_time AT TIME ZONE 'UTC' AS DATE))::DATE AS month, project.id AS project_id, CAST(cost AS DECIMAL(20,6)) AS c,
         COALESCE(len(list_filter(labels, lambda l: lower(trim(l.key)) = 'team' AND trim(l.value) <> '')) > 0, false)
           AS labelled
  FROM billing_export WHERE usage_start_time IS NOT NULL
), g AS (
  SELECT month, project_id, SUM(c) AS tot, COALESCE(SUM(CASE WHEN labelled THEN c END), 0) AS lab FROM r GROUP BY 1, 2
)
SELECT month, project_id, CAST(ROUND(tot, 2) AS DOUBLE) AS total_cost, CAST(ROUND(lab, 2) AS DOUBLE) AS labelled_cost,
       CASE WHEN tot = 0 THEN NULL ELSE ROUND(CAST(lab AS DOUBLE) * 100 / CAST(tot AS DOUBLE), 2) END AS labelled_pct
FROM g
