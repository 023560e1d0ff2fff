"""DuckDB reference queries for the outputs of the daily load jobs."""

from daybook.plans import shared_sql as shared
from daybook.plans.quarantine_sql import BOOKING_ROW_QUARANTINE, CUSTOMER_ROW_QUARANTINE

DAILY_LOAD_DIMENSION = shared.build_history_merge_sql(shared.ACCEPTED_BATCHES)

FIRST_LOAD_BOOTSTRAP = shared.build_history_merge_sql(
    f"SELECT * FROM ({shared.VALID_BATCHES}) ORDER BY date_str OFFSET 1",
    start=f"SELECT * FROM customer_feed WHERE date_str = (SELECT min(date_str) FROM ({shared.VALID_BATCHES}))",
)

REPROCESS_RESENT_BATCHES = shared.build_fact_upsert_sql(
    shared.build_valid_batches_sql(shared.build_status_filter_sql("already_processed"))
)

_CLEAN_FEEDS = {"bookings": "clean_bookings", "customers": "clean_customers"}

DAILY_LOAD_CLEAN_ROWS = f"""
WITH clean_bookings AS (
    FROM booking_feed EXCEPT ALL SELECT * EXCLUDE (reasons) FROM ({BOOKING_ROW_QUARANTINE})),
clean_customers AS (
    FROM customer_feed EXCEPT ALL SELECT * EXCLUDE (reasons) FROM ({CUSTOMER_ROW_QUARANTINE}))
FROM ({shared.build_fact_upsert_sql(shared.build_valid_batches_sql(shared.build_status_filter_sql("ready"), **_CLEAN_FEEDS), **_CLEAN_FEEDS)})
"""

DAILY_LOAD_ALERTS = f"""
WITH status AS ({shared.BATCH_STATUS}),
broken AS ({shared.build_first_failures_sql(shared.build_rule_results_sql("SELECT date_str FROM status"))})
SELECT date_str, 'custom.glue' AS source,
       CASE status WHEN 'missing_pair' THEN 'Glue File Check Failure'
                   WHEN 'already_processed' THEN 'Glue Checkpoint Failure'
                   ELSE 'Glue Data Quality Failure' END AS detail_type,
       CASE status WHEN 'missing_pair' THEN 'Missing paired file for ' || date_str
                   WHEN 'already_processed' THEN 'File pair for ' || date_str || ' already processed'
                   ELSE problem END AS error,
       json_object('job_name', 'daily_load', 'date_str', date_str, 'error', error)::VARCHAR AS detail
FROM status LEFT JOIN broken USING (date_str)
WHERE error IS NOT NULL
"""

LEDGER_COMMIT = f"""
SELECT row_number() OVER (ORDER BY added, entry_no, date_str)::INT AS entry_no, date_str, added
FROM (SELECT *, false AS added FROM ({shared.LEDGER})
      UNION ALL BY NAME
      SELECT *, true AS added FROM ({shared.ACCEPTED_BATCHES}))
"""

# Omits event IDs, timestamps and error messages, which the job generates itself.
FAILURE_NOTIFICATIONS = f"""
WITH failures AS (
    SELECT date_str, detail_type FROM ({DAILY_LOAD_ALERTS})
    UNION ALL
    (SELECT date_str, 'Glue SCD Merge Failure' FROM ({shared.ACCEPTED_BATCHES}) ORDER BY date_str DESC LIMIT 1))
SELECT 'custom_event' AS rule, detail_type, date_str FROM failures
UNION ALL
SELECT 'job_failed', 'Glue Job State Change', date_str FROM failures
"""
