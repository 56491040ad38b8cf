-- VMs opted in by the exact label finops-schedule = business-hours.
WITH sv AS (
  SELECT project_id, split_part(i.zone, '/', -1) AS zone, i.name AS name, max(i.status) AS status
  FROM (SELECT project_id, unnest(instances) AS i FROM scoped_instances)
  WHERE i.labels['finops-schedule'] = 'business-hours'
  GROUP BY 1, 2, 3
)
SELECT project_id, name, zone, status FROM sv
