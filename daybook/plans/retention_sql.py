"""DuckDB reference query for the history that remains after a retention purge."""

RETAINED_HISTORY = """
WITH sightings AS (
    SELECT customer_id, date_str FROM stored_fact
    UNION SELECT customer_id, date_str FROM booking_feed
    UNION SELECT customer_id, date_str FROM customer_feed),
kept AS (
    SELECT customer_id FROM sightings
    WHERE NOT regexp_full_match(date_str, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
       OR coalesce(try_strptime(replace(date_str, '-', ''), '%Y%m%d') >= DATE '2025-02-01', true)
    UNION SELECT customer_id FROM stored_customers WHERE valid_from >= DATE '2025-02-01')
SELECT * FROM stored_customers SEMI JOIN kept USING (customer_id)
UNION ALL
SELECT * FROM stored_customers WHERE customer_id IS NULL AND valid_from >= DATE '2025-02-01'
"""
