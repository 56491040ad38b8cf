-- All waste findings as one table.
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
), dk AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, x.name AS name, x.size_gb AS size_gb,
         split_part(x.type_, '/', -1) AS type, COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(disks) AS x FROM scoped_disks)
), disk AS (
  SELECT project_id, zone, name, max(size_gb) AS size_gb, max(type) AS type, max(user_count) AS user_count
  FROM dk GROUP BY 1, 2, 3
), ud AS (
  SELECT project_id, zone, name, size_gb, type, 'DELETE unattached disk to save cost' AS recommendation
  FROM disk WHERE user_count = 0
), a AS (
  SELECT project_id, split_part(scope, '/', -1) AS scope_name, x.name AS name, x.id AS id, x.address AS address,
         COALESCE(split_part(x.region, '/', -1), '') AS region, x.status AS status, x.address_type AS address_type,
         COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(addresses) AS x FROM scoped_addresses)
), addr AS (
  SELECT project_id, scope_name, name, max(id) AS id, max(address) AS address, max(region) AS region,
         max(status) AS status, max(address_type) AS address_type, CAST(max(user_count) AS BIGINT) AS user_count
  FROM a GROUP BY 1, 2, 3
), uip AS (
  SELECT project_id, scope_name, name, address, region, 'RELEASE unused static IP ($0.01/hr charge)' AS recommendation
  FROM addr WHERE status = 'RESERVED' AND user_count = 0
)
SELECT project_id, 'vm' AS kind, zone AS location, name, printf('%.2f', avg_cpu_percent) AS detail, recommendation FROM idle
UNION ALL
SELECT project_id, 'disk', zone, name, CAST(size_gb AS VARCHAR), recommendation FROM ud
UNION ALL
SELECT project_id, 'ip', scope_name, name, address, recommendation FROM uip
