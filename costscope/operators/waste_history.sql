-- Unused spells of disks and static addresses: each first unused listing is followed to the first later listing that differs.
WITH pages AS (
  SELECT 'disk' AS kind, project_id, listed_at,
         [{'id': d.id, 'unused': coalesce(len(d.users), 0) = 0} for d in disks] AS items FROM disk_listings
  UNION ALL
  SELECT 'address', project_id, listed_at,
         [{'id': a.id, 'unused': coalesce(len(a.users), 0) = 0 AND coalesce(a.status = 'RESERVED', false)} for a in addresses]
  FROM address_listings
), listings AS (
  SELECT kind, project_id, listed_at, row_number() OVER (PARTITION BY kind, project_id ORDER BY listed_at) AS n
  FROM (SELECT DISTINCT kind, project_id, listed_at FROM pages)
), shown AS (
  SELECT kind, project_id, i.id AS id, n, bool_and(i.unused) AS unused
  FROM (SELECT kind, project_id, listed_at, unnest(items) AS i FROM pages) JOIN listings USING (kind, project_id, listed_at)
  WHERE i.id IS NOT NULL GROUP BY ALL
), resources AS (SELECT DISTINCT kind, project_id, id FROM shown
), grid AS (
  SELECT r.kind, r.project_id, r.id, l.n, l.listed_at, s.unused IS NOT NULL AS present, coalesce(s.unused, false) AS unused
  FROM resources r JOIN listings l USING (kind, project_id)
  LEFT JOIN shown s ON s.kind = r.kind AND s.project_id = r.project_id AND s.id = r.id AND s.n = l.n
), starts AS (
  SELECT * FROM grid QUALIFY unused AND NOT coalesce(lag(unused) OVER (PARTITION BY kind, project_id, id ORDER BY n), false)
), ends AS (
  SELECT s.kind, s.project_id, s.id, s.listed_at AS unused_from, min(g.n) AS end_n
  FROM starts s LEFT JOIN grid g ON g.kind = s.kind AND g.project_id = s.project_id AND g.id = s.id AND g.n > s.n AND NOT g.unused
  GROUP BY ALL
)
SELECT e.kind, e.project_id, e.id, e.unused_from, g.listed_at AS unused_until,
       CASE WHEN g.n IS NULL THEN 'open' WHEN g.present THEN 'used' ELSE 'gone' END AS outcome,
       (epoch_us(coalesce(g.listed_at, last.listed_at)) - epoch_us(e.unused_from)) / 3.6e9 AS hours
FROM ends e
LEFT JOIN grid g ON g.kind = e.kind AND g.project_id = e.project_id AND g.id = e.id AND g.n = e.end_n
JOIN (SELECT kind, project_id, max(listed_at) AS listed_at FROM listings GROUP BY ALL) last
  ON last.kind = e.kind AND last.project_id = e.project_id
