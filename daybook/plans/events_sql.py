"""DuckDB reference queries for the arrival trigger and alert routing."""

PARSED_BUS_EVENTS = """
SELECT * REPLACE (TRY_CAST(detail AS JSON) AS detail) FROM (SELECT DISTINCT * FROM bus_events)
"""

ARRIVAL_TRIGGER = """
WITH notices AS (
    SELECT event_id, received_at, TRY_CAST(payload AS JSON) AS n,
           'source/customer-data/customers_2024-07-25.csv' AS fallback
    FROM (SELECT DISTINCT * FROM arrival_events)),
named AS (
    SELECT event_id, received_at, CASE
               WHEN json_type(n) IS DISTINCT FROM 'OBJECT' THEN NULL
               WHEN NOT json_exists(n, '$.Records') THEN fallback
               WHEN json_type(n, '$.Records[0]') IS DISTINCT FROM 'OBJECT' THEN NULL
               WHEN NOT json_exists(n, '$.Records[0].s3') THEN fallback
               WHEN json_type(n, '$.Records[0].s3') <> 'OBJECT' THEN NULL
               WHEN NOT json_exists(n, '$.Records[0].s3.object') THEN fallback
               WHEN json_type(n, '$.Records[0].s3.object') <> 'OBJECT' THEN NULL
               WHEN NOT json_exists(n, '$.Records[0].s3.object.key') THEN fallback
               WHEN json_type(n, '$.Records[0].s3.object.key') = 'VARCHAR'
                   THEN n ->> '$.Records[0].s3.object.key'
           END AS object_key,
           replace(string_split(object_key, '_')[-1], '.csv', '') AS date_str
    FROM notices)
SELECT event_id, e.object_key, date_str,
       CASE WHEN b.arrived_at <= received_at AND c.arrived_at <= received_at THEN 200
            WHEN date_str IS NOT NULL THEN 404 END AS status_code,
       if(status_code = 200, 'Job triggered for ', 'Missing paired file for ') || date_str AS message,
       if(status_code = 200, c.object_key, NULL) AS job_key
FROM named e
LEFT JOIN landing_files b ON b.object_key = 'source/booking-data/bookings_' || date_str || '.csv'
LEFT JOIN landing_files c ON c.object_key = 'source/customer-data/customers_' || date_str || '.csv'
"""

ALERT_ROUTING = f"""
SELECT event_id, event_time,
       CASE WHEN detail_type = 'Glue Job State Change' AND (detail ->> 'state') = 'FAILED'
                THEN 'job_failed'
            WHEN source = 'custom.glue' THEN 'custom_event' END AS rule,
       detail_type, detail ->> 'job_name' AS job_name, detail ->> 'date_str' AS date_str,
       detail ->> 'error' AS error,
       TRY_CAST(detail ->> 'row_count_before' AS BIGINT) AS row_count_before,
       TRY_CAST(detail ->> 'row_count_after' AS BIGINT) AS row_count_after,
       TRY_CAST(detail ->> 'expected_max' AS BIGINT) AS expected_max
FROM ({PARSED_BUS_EVENTS})
WHERE rule IS NOT NULL
"""
