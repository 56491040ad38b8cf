-- Running VMs per project and ten-percent band of mean CPU (NULL: no points).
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
keys AS (SELECT DISTINCT project_id, zone, name, k FROM (
  SELECT project_id, zone, name, name AS k FROM inv UNION ALL SELECT project_id, zone, name, CAST(id AS VARCHAR) FROM inv
) WHERE k IS NOT NULL),
run AS (SELECT * FROM inv WHERE status = 'RUNNING'),
mp AS (
  SELECT k.project_id, k.zone, k.name, cp.cpu_percent
  FROM keys k JOIN cp ON cp.project_id = k.project_id AND cp.zone = k.zone AND cp.instance_id = k.k
),
vs AS (
  SELECT r.*, COUNT(mp.cpu_percent) AS n, AVG(mp.cpu_percent) AS m
  FROM run r LEFT JOIN mp ON mp.project_id = r.project_id AND mp.zone = r.zone AND mp.name = r.name
  GROUP BY ALL
)
SELECT project_id, CAST(CASE WHEN m >= 100 THEN 100 ELSE floor(m / 10) * 10 END AS INTEGER) AS band, COUNT(*) AS vms FROM vs GROUP BY 1, 2
