"""DuckDB reference queries for the feed data quality reports."""

from daybook.plans import shared_sql as shared

QUALITY_RULE_REPORT = f"""
SELECT *, ordinal IS NOT DISTINCT FROM
              min(ordinal) FILTER (NOT passed) OVER (PARTITION BY date_str) AS first_failure
FROM ({shared.build_rule_results_sql()})
"""

DUPLICATE_KEY_OFFENDERS = """
SELECT 'bookings' AS feed, date_str, booking_id AS key_value, count(*) AS row_count,
       count(DISTINCT b) AS variants
FROM booking_feed b WHERE booking_id IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'customers', date_str, customer_id, count(*), count(DISTINCT c)
FROM customer_feed c WHERE customer_id IS NOT NULL GROUP BY 2, 3 HAVING count(*) > 1
"""

UNNAMED_BOOKINGS = f"""
SELECT date_str, booking_id, customer_id, booking_type, column_name, passed AS rule_passed
FROM (SELECT *, 'hotel_name' AS column_name FROM booking_feed
      WHERE booking_type = 'Hotel' AND coalesce(trim(hotel_name, ' '), '') = ''
      UNION ALL
      SELECT *, 'flight_number' FROM booking_feed
      WHERE booking_type = 'Flight' AND coalesce(trim(flight_number, ' '), '') = '')
JOIN ({shared.build_rule_results_sql()}) USING (date_str, column_name)
"""

FEED_COLUMN_PROFILE = """
WITH cells AS (
    SELECT 'bookings' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM booking_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE date_str)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE date_str))))
SELECT feed, date_str, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count, max(copies) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY feed, date_str, column_name, value) AS copies
      FROM cells)
GROUP BY 1, 2, 3
"""
