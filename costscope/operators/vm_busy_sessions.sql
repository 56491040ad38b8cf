-- Stretches of CPU points above 60 percent that are less than four hours apart.
WITH points AS (
  SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
         p.interval.end_time AS ts, MAX(p.value.double_value * 100) AS cpu
  FROM (SELECT project_id, resource, unnest(points) AS p FROM metric_series
        WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization')
  GROUP BY ALL
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 4 HOURS THEN 0 ELSE 1 END AS begins
  FROM points WHERE cpu > 60 WINDOW w AS (PARTITION BY project_id, instance_id, zone ORDER BY ts)
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY project_id, instance_id, zone ORDER BY ts) AS session FROM marked
)
SELECT project_id, instance_id, zone, min(ts) AS session_start, max(ts) AS session_end, COUNT(*) AS points,
       AVG(cpu) AS avg_cpu_percent, MAX(cpu) AS max_cpu_percent
FROM numbered GROUP BY project_id, instance_id, zone, session
