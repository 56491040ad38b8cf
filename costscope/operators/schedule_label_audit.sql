-- VMs whose schedule label nearly matches the opt-in but is not exactly it.
WITH e AS (
  SELECT project_id, split_part(i.zone, '/', -1) AS zone, i.name AS name, i.status AS status, i.labels AS labels
  FROM (SELECT project_id, unnest(instances) AS i FROM scoped_instances)
), vm AS (
  SELECT project_id, zone, name, max(status) AS status,
         bool_or(COALESCE(labels['finops-schedule'] = 'business-hours', false)) AS opted_in
  FROM e GROUP BY 1, 2, 3
), l AS (
  SELECT DISTINCT project_id, zone, name, kv.key AS label_key, kv.value AS label_value
  FROM (SELECT project_id, zone, name, unnest(map_entries(labels)) AS kv FROM e WHERE labels IS NOT NULL)
)
SELECT l.project_id, l.zone, l.name, vm.status, l.label_key, l.label_value, vm.opted_in
FROM l JOIN vm USING (project_id, zone, name)
WHERE lower(trim(l.label_key)) = 'finops-schedule' AND lower(trim(l.label_value)) = 'business-hours'
  AND NOT (l.label_key = 'finops-schedule' AND COALESCE(l.label_value = 'business-hours', false))
