"""DuckDB SQL equivalents of the final output of the event bus streams."""

from daybook.plans.events_sql import ALERT_ROUTING, PARSED_BUS_EVENTS

OUTBOX = ALERT_ROUTING

ALERT_BURSTS = f"""
WITH alerts AS (
    SELECT event_time, detail_type, detail ->> 'job_name' AS job_name,
           detail ->> 'date_str' AS date_str,
           event_time > INTERVAL 30 MINUTES + lag(event_time)
               OVER (PARTITION BY job_name, detail_type ORDER BY event_time) AS after_pause
    FROM ({PARSED_BUS_EVENTS}) WHERE source = 'custom.glue' AND job_name IS NOT NULL)
SELECT job_name, detail_type, min(event_time) AS first_at, max(event_time) AS last_at,
       count(*) AS alerts, count(DISTINCT date_str) AS batches
FROM (SELECT *, count(*) FILTER (after_pause)
                    OVER (PARTITION BY job_name, detail_type ORDER BY event_time) AS burst
      FROM alerts)
GROUP BY job_name, detail_type, burst
"""
