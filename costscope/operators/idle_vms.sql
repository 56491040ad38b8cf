-- Running VMs under 5% mean CPU, matched by name; no samples counts as 0.
WITH inst AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, i.name AS name, i.id AS id, i.status AS status,
         split_part(i.machine_type, '/', -1) AS machine_type, i.labels['finops-schedule'] AS schedule_label
  FROM (SELECT project_id, scope, unnest(instances) AS i FROM scoped_instances)
), inv AS (
  SELECT project_id, zone, name, max(id) AS id, max(status) AS status, max(machine_type) AS machine_type,
         max(schedule_label) AS schedule_label
  FROM inst GROUP BY 1, 2, 3
), pts AS (
  SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
         p.interval.end_time AS ts, p.value.double_value * 100 AS cpu_percent
  FROM (SELECT project_id, resource, unnest(points) AS p FROM metric_series
        WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization')
), cp AS (
  SELECT project_id, instance_id, zone, ts, MAX(cpu_percent) AS cpu_percent FROM pts
  WHERE cpu_percent IS NOT NULL AND ts > TIMESTAMPTZ '2026-12-08 14:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-15 14:00:00+00'
  GROUP BY 1, 2, 3, 4
),
avgc AS (SELECT project_id, instance_id, AVG(cpu_percent) AS m FROM cp GROUP BY 1, 2),
idle AS (
  SELECT i.project_id, i.name, i.zone, i.status, i.machine_type, round_even(COALESCE(a.m, 0.0), 2) + 0.0 AS avg_cpu_percent,
         'STOP or DELETE — low CPU utilization' AS recommendation
  FROM inv i LEFT JOIN avgc a ON a.project_id = i.project_id AND a.instance_id = i.name
  WHERE i.status = 'RUNNING' AND COALESCE(a.m, 0.0) < 5.0
)
SELECT * FROM idle
