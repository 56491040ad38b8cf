-- Mean CPU per project and instance label over the trailing seven days, pooled over points.
WITH pts AS (
  SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
         p.interval.end_time AS ts, p.value.double_value * 100 AS cpu_percent
  FROM (SELECT project_id, resource, unnest(points) AS p FROM metric_series
        WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization')
), cp AS (
  SELECT project_id, instance_id, zone, ts, MAX(cpu_percent) AS cpu_percent FROM pts
  WHERE cpu_percent IS NOT NULL AND ts > TIMESTAMPTZ '2026-12-08 14:00:00+00' AND ts <= TIMESTAMPTZ '2026-12-15 14:00:00+00'
  GROUP BY 1, 2, 3, 4
)
SELECT project_id, instance_id, AVG(cpu_percent) AS avg_cpu_percent, COUNT(*) AS points FROM cp GROUP BY 1, 2
