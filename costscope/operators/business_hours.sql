-- Each distinct usage start instant flagged for New York business hours.
WITH t AS (SELECT DISTINCT usage_start_time AS ts FROM billing_export WHERE usage_start_time IS NOT NULL)
SELECT ts, isodow(ts AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
           AND hour(ts AT TIME ZONE 'America/New_York') BETWEEN 8 AND 17 AS business_hours
FROM t
