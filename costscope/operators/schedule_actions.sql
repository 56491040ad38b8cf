-- Start/stop decisions at 2026-12-15 14:00 UTC.
WITH sv AS (
  SELECT project_id, split_part(i.zone, '/', -1) AS zone, i.name AS name, max(i.status) AS status
  FROM (SELECT project_id, unnest(instances) AS i FROM scoped_instances)
  WHERE i.labels['finops-schedule'] = 'business-hours'
  GROUP BY 1, 2, 3
), a AS (SELECT project_id, name AS vm, zone,
       CASE WHEN (isodow(TIMESTAMPTZ '2026-12-15 14:00:00+00' AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5 AND hour(TIMESTAMPTZ '2026-12-15 14:00:00+00' AT TIME ZONE 'America/New_York') BETWEEN 8 AND 17) AND status = 'TERMINATED' THEN 'STARTED'
            WHEN NOT (isodow(TIMESTAMPTZ '2026-12-15 14:00:00+00' AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5 AND hour(TIMESTAMPTZ '2026-12-15 14:00:00+00' AT TIME ZONE 'America/New_York') BETWEEN 8 AND 17) AND status = 'RUNNING' THEN 'STOPPED' END AS action
FROM sv)
SELECT * FROM a WHERE action IS NOT NULL
