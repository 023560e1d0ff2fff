"""DuckDB reference queries for the customer history jobs."""

from daybook.plans import shared_sql as shared
from daybook.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    VERSION_COLUMNS,
    FEED_BATCHES,
    MERGEABLE_ROWS,
    OPEN_END_SQL,
)

SCD2_CLOSE_ONLY_MERGE = shared.build_history_merge_sql(
    FEED_BATCHES, incoming=MERGEABLE_ROWS
)

SCD2_CLOSE_AND_OPEN_MERGE = shared.build_history_merge_sql(
    FEED_BATCHES, incoming=MERGEABLE_ROWS, reopen=True
)

SCD2_NULL_SAFE_MERGE = shared.build_history_merge_sql(
    FEED_BATCHES, incoming=MERGEABLE_ROWS, reopen=True, differs="IS DISTINCT FROM"
)

SCD2_MERGE_METRICS = f"""{shared.build_history_states_cte(FEED_BATCHES, incoming=MERGEABLE_ROWS)},
sizes AS (SELECT step, count(*) FILTER (real) AS total, count(*) FILTER (valid_to = {OPEN_END_SQL}) AS active
          FROM states GROUP BY step)
SELECT date_str, customer_count, b.total AS row_count_before, b.active AS active_before,
       a.total AS row_count_after, a.active AS active_after,
       b.total + customer_count AS expected_max, a.total > expected_max AS anomaly
FROM steps JOIN sizes b ON b.step = steps.step - 1 JOIN sizes a ON a.step = steps.step
JOIN (SELECT date_str, count(*) AS customer_count FROM customer_feed GROUP BY 1) USING (date_str)
"""

SCD2_MERGE_CONFLICTS = f"""
WITH ids AS (
    SELECT date_str, count(*) AS copies, count(customer_id) > 1 AS repeats,
           EXISTS (FROM stored_customers s
                   WHERE s.customer_id = c.customer_id AND s.valid_to = {OPEN_END_SQL}) AS is_open
    FROM customer_feed c GROUP BY date_str, customer_id)
SELECT date_str, sum(copies)::BIGINT AS source_rows,
       count(*) FILTER (repeats AND is_open) AS ambiguous_customers,
       count(*) FILTER (repeats AND NOT is_open) AS double_inserts,
       if(ambiguous_customers > 0, 'failed', 'mergeable') AS status,
       if(ambiguous_customers > 0, 'Glue SCD Merge Failure', NULL) AS detail_type
FROM ids GROUP BY date_str
"""

SCD2_NULL_SAFE_REBUILD = f"""
SELECT {VERSION_COLUMNS}, lead(valid_from, 1, {OPEN_END_SQL}) OVER w AS valid_to,
       (row_number() OVER w)::INT AS version, date_str AS first_batch
FROM (SELECT *, to_json(row({ATTRIBUTE_COLUMNS}, valid_from))::VARCHAR AS content
      FROM ({MERGEABLE_ROWS}) WHERE customer_id IS NOT NULL
      QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY date_str))
WINDOW w AS (PARTITION BY customer_id ORDER BY date_str)
"""

SCD2_HISTORY_REPAIR = f"""
WITH kept AS (
    SELECT *, to_json(row({ATTRIBUTE_COLUMNS}))::VARCHAR AS content
    FROM stored_customers WHERE customer_id IS NOT NULL AND valid_from < {OPEN_END_SQL}
    QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from
        ORDER BY valid_to DESC, customer_name DESC, customer_address DESC, email DESC,
                 phone_number DESC NULLS LAST) = 1),
changes AS (
    FROM kept
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT {VERSION_COLUMNS},
       lead(valid_from, 1, {OPEN_END_SQL}) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
FROM changes
"""
