-- Unattached disks and their gigabytes per project and type.
WITH dk AS (
  SELECT project_id, split_part(scope, '/', -1) AS zone, x.name AS name, x.size_gb AS size_gb,
         split_part(x.type_, '/', -1) AS type, COALESCE(len(x.users), 0) AS user_count
  FROM (SELECT project_id, scope, unnest(disks) AS x FROM scoped_disks)
), disk AS (
  SELECT project_id, zone, name, max(size_gb) AS size_gb, max(type) AS type, max(user_count) AS user_count
  FROM dk GROUP BY 1, 2, 3
), ud AS (
  SELECT project_id, zone, name, size_gb, type, 'DELETE unattached disk to save cost' AS recommendation
  FROM disk WHERE user_count = 0
)
SELECT project_id, type, COUNT(*) AS disks, CAST(SUM(size_gb) AS BIGINT) AS total_gb,
       COUNT(*) FILTER (WHERE size_gb IS NULL) AS unknown_size
FROM ud GROUP BY 1, 2
