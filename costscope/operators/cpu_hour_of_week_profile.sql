-- Mean CPU per instance by New York weekday (1 = Monday) and hour.
WITH pts AS (
  SELECT project_id, resource.labels['instance_id'] AS instance_id, resource.labels['zone'] AS zone,
         metric.labels['instance_name'] AS instance_name,
         p.interval.end_time AS ts, p.value.double_value * 100 AS cpu_percent
  FROM (SELECT project_id, resource, metric, unnest(points) AS p FROM metric_series
        WHERE metric.type = 'compute.googleapis.com/instance/cpu/utilization')
), ap AS (
  SELECT project_id, instance_id, zone, ts, MAX(cpu_percent) AS cpu_percent, MAX(instance_name) AS instance_name
  FROM pts WHERE cpu_percent IS NOT NULL GROUP BY 1, 2, 3, 4
), l AS (SELECT *, ts AT TIME ZONE 'America/New_York' AS lt FROM ap)
SELECT project_id, instance_id, zone, CAST(isodow(lt) AS INTEGER) AS weekday, CAST(hour(lt) AS INTEGER) AS hour,
       AVG(cpu_percent) AS avg_cpu_percent, COUNT(*) AS points,
       isodow(lt) <= 5 AND hour(lt) BETWEEN 8 AND 17 AS in_business_hours
FROM l GROUP BY 1, 2, 3, 4, 5, 8
