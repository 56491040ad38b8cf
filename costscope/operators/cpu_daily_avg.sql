-- Daily CPU statistics per instance label and zone over all distinct points.
WITH pts AS (
  SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
         metric.labels['instance_name'] AS instance_name,
         p.interval.end_time AS ts, p.value.double_value * 100 AS cpu_percent
  FROM (SELECT project_id, resource, metric, unnest(points) AS p FROM metric_series
        WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization')
), ap AS (
  SELECT project_id, instance_id, zone, ts, MAX(cpu_percent) AS cpu_percent, MAX(instance_name) AS instance_name
  FROM pts WHERE cpu_percent IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT project_id, instance_id, zone, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, AVG(cpu_percent) AS avg_cpu_percent,
       MIN(cpu_percent) AS min_cpu_percent, MAX(cpu_percent) AS max_cpu_percent, COUNT(*) AS points
FROM ap GROUP BY 1, 2, 3, 4
