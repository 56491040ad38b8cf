-- VM counts per project, zone, machine type and status.
WITH inst AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, i.name AS name, i.id AS id, i.status AS status,
         split_part(i.machine_type, '/', -1) AS machine_type, i.labels['finops-schedule'] AS schedule_label
  FROM (SELECT project_id, scope, unnest(instances) AS i FROM scoped_instances)
), inv AS (
  SELECT project_id, zone, name, max(id) AS id, max(status) AS status, max(machine_type) AS machine_type,
         max(schedule_label) AS schedule_label
  FROM inst GROUP BY 1, 2, 3
)
SELECT project_id, zone, machine_type, status, COUNT(*) AS vms FROM inv GROUP BY 1, 2, 3, 4
