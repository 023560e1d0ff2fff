"""DuckDB reference SQL for the backlog, arrival event, ledger and job run reports."""

from daybook.plans import shared_sql as shared
from daybook.plans.events_sql import PARSED_BUS_EVENTS

BATCH_STATUS = shared.BATCH_STATUS

UNANNOUNCED_FILES = r"""
SELECT object_key, regexp_replace(object_key, 'source/[^/]+/[^/]+$', '') AS prefix,
       split_part(split_part(object_key, '/', -1), '_', 1) AS kind,
       regexp_extract(object_key, '_([^_]+)\.csv$', 1) AS date_str, arrived_at
FROM (FROM landing_files UNION ALL BY NAME FROM csv_uploads)
WHERE regexp_full_match(
          object_key, '(?s)(|.*/)source/(booking-data/bookings|customer-data/customers)_[^_/]+\.csv')
  AND NOT EXISTS (FROM arrival_events
                  WHERE (TRY_CAST(payload AS JSON) ->> '$.Records[0].s3.object.key') = object_key)
"""

LEDGER_LOST_BATCHES = f"""
WITH held AS (SELECT DISTINCT version_id, date_str FROM ({shared.LEDGER_VERSION_ENTRIES})),
versions AS (SELECT *, lag(version_id) OVER (ORDER BY version_id) AS preceding_id FROM ledger_versions)
SELECT h.date_str, v.version_id AS lost_in, v.written_at AS lost_at,
       (SELECT min(version_id) FROM held later
        WHERE later.date_str = h.date_str AND later.version_id > v.version_id) AS restored_in
FROM versions v JOIN held h ON h.version_id = v.preceding_id
WHERE NOT EXISTS (FROM held now WHERE now.date_str = h.date_str AND now.version_id = v.version_id)
"""

LEDGER_FACT_CONSISTENCY = f"""
SELECT date_str, count(entry_no) AS ledger_entries, count(customer_id) AS fact_rows,
       sum(total_amount_sum)::DECIMAL(28, 2) AS total_amount,
       CASE WHEN ledger_entries = 0 THEN 'not_in_ledger' WHEN fact_rows = 0 THEN 'no_facts'
            WHEN ledger_entries > 1 THEN 'listed_twice' ELSE 'consistent' END AS state
FROM (SELECT * FROM ({shared.LEDGER}) UNION ALL BY NAME SELECT * FROM stored_fact)
GROUP BY date_str
"""

JOB_RUN_RELIABILITY = f"""
WITH events AS (
    SELECT event_id, event_time, detail ->> 'job_name' AS job_name, detail ->> 'run_id' AS run_id,
           detail ->> 'state' AS state,
           state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') AS is_final
    FROM ({PARSED_BUS_EVENTS}) WHERE detail_type = 'Glue Job State Change'),
runs AS (
    SELECT job_name, min(event_time) FILTER (state = 'RUNNING') AS started,
           max(event_time) FILTER (is_final) AS ended,
           last(state ORDER BY event_time, event_id) FILTER (is_final) AS outcome
    FROM events WHERE job_name IS NOT NULL AND run_id IS NOT NULL GROUP BY job_name, run_id)
SELECT job_name, count(*) AS runs, count(*) FILTER (outcome = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (outcome = 'FAILED') AS failed,
       count(*) FILTER (outcome IN ('TIMEOUT', 'STOPPED')) AS aborted,
       count(*) FILTER (outcome IS NULL) AS unfinished,
       avg(epoch_us(ended) - epoch_us(started))
           FILTER (outcome = 'SUCCEEDED' AND started <= ended) / 1e6 AS mean_seconds
FROM runs GROUP BY job_name
"""
