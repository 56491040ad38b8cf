-- One row per listed disk with its attachment count.
WITH d AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, x.name AS name, x.id AS id, x.size_gb AS size_gb,
         split_part(x.type_, '/', -1) AS type, x.status AS status, COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(disks) AS x FROM scoped_disks)
)
SELECT project_id, zone, name, max(id) AS id, max(size_gb) AS size_gb, max(type) AS type, max(status) AS status,
       CAST(max(user_count) AS BIGINT) AS user_count
FROM d GROUP BY 1, 2, 3
