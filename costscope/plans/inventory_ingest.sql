-- VMs, disks and static addresses of all projects as one flat table.
WITH i AS (
  SELECT project_id, split_part(scope, '/', -1) AS location, x.id AS id, x.name AS name, x.status AS status,
         x.labels['finops-schedule'] AS schedule_label
  FROM (SELECT project_id, scope, unnest(instances) AS x FROM scoped_instances)
), d AS (
  SELECT project_id, split_part(scope, '/', -1) AS location, x.id AS id, x.name AS name, x.status AS status,
         x.size_gb AS size_gb, COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(disks) AS x FROM scoped_disks)
), a AS (
  SELECT project_id, split_part(scope, '/', -1) AS location, x.id AS id, x.name AS name, x.status AS status,
         x.address AS address, COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(addresses) AS x FROM scoped_addresses)
)
SELECT project_id, 'instance' AS kind, max(id) AS id, name, location, max(status) AS status, NULL::BIGINT AS size_gb,
       NULL::VARCHAR AS address, NULL::BIGINT AS user_count, max(schedule_label) AS schedule_label
FROM i GROUP BY project_id, location, name
UNION ALL
SELECT project_id, 'disk', max(id), name, location, max(status), max(size_gb), NULL, CAST(max(user_count) AS BIGINT), NULL
FROM d GROUP BY project_id, location, name
UNION ALL
SELECT project_id, 'address', max(id), name, location, max(status), NULL, max(address), CAST(max(user_count) AS BIGINT), NULL
FROM a GROUP BY project_id, location, name
