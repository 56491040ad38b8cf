-- Mean CPU of each VM in every spell that successive listings show it with one status.
WITH shown AS (
  SELECT project_id, zone, vm.name AS name, vm.id AS id, listed_at, min(vm.status) AS status
  FROM (SELECT project_id, split_part(scope, '/', -1) AS zone, listed_at, unnest(instances) AS vm FROM instance_listings)
  WHERE vm.name IS NOT NULL AND vm.id IS NOT NULL GROUP BY ALL
), listings AS (
  SELECT project_id, listed_at, row_number() OVER w AS n, lead(listed_at) OVER w AS next_at
  FROM (SELECT DISTINCT project_id, listed_at FROM instance_listings) WINDOW w AS (PARTITION BY project_id ORDER BY listed_at)
), marked AS (
  SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS begins
  FROM shown JOIN listings USING (project_id, listed_at) WINDOW w AS (PARTITION BY project_id, zone, name, id ORDER BY n)
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY project_id, zone, name, id ORDER BY n) AS spell FROM marked
), spells AS (
  SELECT project_id, zone, name, id, any_value(status) AS status, min(listed_at) AS spell_start,
         coalesce(arg_max(coalesce(next_at, listed_at), n), max(listed_at)) AS spell_end
  FROM numbered GROUP BY project_id, zone, name, id, spell
), points AS (
  SELECT project_id, instance_id, zone, ts, MAX(v) AS cpu FROM (
    SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
           p.interval.end_time AS ts, p.value.double_value * 100 AS v
    FROM (SELECT project_id, resource, unnest(points) AS p FROM metric_series
          WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization'))
  WHERE v IS NOT NULL GROUP BY ALL
)
SELECT s.project_id, s.zone, s.name, s.id, s.status, s.spell_start, s.spell_end, COUNT(p.ts) AS points, AVG(p.cpu) AS avg_cpu_percent
FROM spells s LEFT JOIN points p
  ON p.project_id = s.project_id AND p.zone = s.zone AND p.instance_id IN (s.name, CAST(s.id AS VARCHAR))
 AND p.ts >= s.spell_start AND p.ts < s.spell_end
GROUP BY ALL
