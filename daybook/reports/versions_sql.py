"""DuckDB reference SQL for the SCD Type 2 customer history reports."""

from daybook.plans.shared_sql import (
    ATTRIBUTE_COLUMNS,
    VERSION_COLUMNS,
    OPEN_END_SQL,
    UNIQUE_CUSTOMER_ROWS,
)

_VALID_VERSIONS = (
    "FROM stored_customers WHERE customer_id IS NOT NULL AND valid_from < valid_to"
)

SCD2_INTERVAL_AUDIT = f"""
WITH proper AS (SELECT *, row_number() OVER (ORDER BY valid_from) AS n {_VALID_VERSIONS}),
pairs AS (
    SELECT customer_id, count(*) AS pairs FROM proper a JOIN proper b USING (customer_id)
    WHERE a.n < b.n AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to GROUP BY 1),
gaps AS (
    SELECT customer_id, sum(greatest(gap, 0)) AS days
    FROM (SELECT customer_id, valid_from - max(valid_to) OVER (PARTITION BY customer_id ORDER BY n
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
          FROM proper)
    GROUP BY 1)
SELECT customer_id, count(*) AS versions, count(*) FILTER (valid_to = {OPEN_END_SQL}) AS open_rows,
       count(*) FILTER (valid_to = valid_from) AS empty_rows,
       count(*) FILTER (valid_to < valid_from) AS reversed_rows,
       coalesce(max(pairs), 0) AS overlapping_pairs, coalesce(max(days), 0)::BIGINT AS gap_days,
       open_rows = 1 AND greatest(empty_rows, reversed_rows, overlapping_pairs, gap_days) = 0 AS sound
FROM stored_customers LEFT JOIN pairs USING (customer_id) LEFT JOIN gaps USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_BASE_OVER_TIME = f"""
WITH proper AS ({_VALID_VERSIONS}),
days AS (SELECT valid_from AS d FROM proper UNION SELECT valid_to FROM proper EXCEPT SELECT {OPEN_END_SQL}),
validity AS (
    SELECT d, bool_or(d < valid_to) AS today, bool_or(valid_from < d) AS yesterday
    FROM days JOIN proper ON d BETWEEN valid_from AND valid_to GROUP BY d, customer_id)
SELECT d AS change_date, count(*) FILTER (today) AS valid_customers,
       count(*) FILTER (today AND NOT yesterday) AS gained,
       count(*) FILTER (yesterday AND NOT today) AS lost
FROM validity GROUP BY d
"""

BOOKINGS_POINT_IN_TIME = """
SELECT date_str, booking_id, b.customer_id, booking_date, amount,
       customer_name, customer_address, email, valid_from, valid_to
FROM (SELECT *, row_number() OVER () AS n FROM booking_feed) b
LEFT JOIN stored_customers s
  ON s.customer_id = b.customer_id AND valid_from <= booking_date AND booking_date < valid_to
QUALIFY row_number() OVER (PARTITION BY n
    ORDER BY valid_from DESC, valid_to DESC, customer_name DESC, customer_address DESC, email DESC) = 1
"""

CUSTOMER_ATTRIBUTE_CHANGES = f"""
SELECT customer_id, date_str, attribute, lag(date_str) OVER w AS previous_batch,
       lag(value) OVER w AS old_value, value AS new_value,
       old_value IS NULL OR new_value IS NULL AS overlooked
FROM (SELECT * REPLACE (valid_from::VARCHAR AS valid_from)
      FROM ({UNIQUE_CUSTOMER_ROWS}) WHERE customer_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (value FOR attribute IN ({ATTRIBUTE_COLUMNS}, valid_from))
WINDOW w AS (PARTITION BY customer_id, attribute ORDER BY date_str)
QUALIFY previous_batch IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

CUSTOMER_CURRENT_VIEW = f"""
SELECT {VERSION_COLUMNS}, date_str AS last_batch,
       EXISTS (FROM stored_customers s
               WHERE s.customer_id = c.customer_id AND s.valid_to = {OPEN_END_SQL}) AS has_open_row
FROM (FROM customer_feed UNION ALL BY NAME FROM stored_customers) c
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY date_str DESC, valid_to DESC, valid_from DESC, customer_name DESC,
             customer_address DESC, email DESC, phone_number DESC) = 1
"""
