-- Lookback cost of each listed VM from billing rows naming it as their resource.
WITH inst AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, i.name AS name, i.id AS id, i.status AS status,
         split_part(i.machine_type, '/', -1) AS machine_type, i.labels['finops-schedule'] AS schedule_label
  FROM (SELECT project_id, scope, unnest(instances) AS i FROM scoped_instances)
), inv AS (
  SELECT project_id, zone, name, max(id) AS id, max(status) AS status, max(machine_type) AS machine_type,
         max(schedule_label) AS schedule_label
  FROM inst GROUP BY 1, 2, 3
), vc AS (
  SELECT project.id AS project_id, location.zone AS zone, resource.name AS name, SUM(CAST(cost AS DECIMAL(20,6))) AS c, COUNT(*) AS n
  FROM billing_export WHERE usage_start_time >= TIMESTAMPTZ '2026-12-02 00:00:00+00' AND resource.name IS NOT NULL GROUP BY 1, 2, 3
), att AS (
  SELECT i.project_id, i.zone, i.name, i.status, CAST(ROUND(COALESCE(v.c, 0), 2) AS DOUBLE) AS cost_usd,
         COALESCE(v.n, 0) AS rows
  FROM inv i LEFT JOIN vc v ON v.project_id = i.project_id AND v.zone = i.zone AND v.name = i.name
)
SELECT * FROM att
