-- Past checks of opted-in VMs against New York business hours.
WITH entries AS (
  SELECT project_id, split_part(i.zone, '/', -1) AS zone, i.name AS name, listed_at, i.status AS status,
         isodow(listed_at AT TIME ZONE 'America/New_York') <= 5
           AND hour(listed_at AT TIME ZONE 'America/New_York') BETWEEN 8 AND 17 AS in_hours
  FROM (SELECT project_id, listed_at, unnest(instances) AS i FROM instance_listings)
  WHERE i.labels['finops-schedule'] = 'business-hours'
)
SELECT project_id, zone, name, count(DISTINCT listed_at) AS checks,
       count(DISTINCT listed_at) FILTER (NOT in_hours AND status = 'RUNNING') AS on_outside_hours,
       count(DISTINCT listed_at) FILTER (in_hours AND status = 'TERMINATED') AS off_in_hours,
       max(listed_at) FILTER (status = CASE WHEN in_hours THEN 'TERMINATED' ELSE 'RUNNING' END) AS last_wrong_at
FROM entries GROUP BY ALL
