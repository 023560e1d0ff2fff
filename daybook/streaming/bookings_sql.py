"""DuckDB SQL equivalents of the final output of the booking streams."""

from daybook.plans import shared_sql as shared

UPSERTED_FACT = shared.build_fact_upsert_sql()

QUALITY_FIGURES = """
SELECT date_str, count(*) AS row_count, count(booking_id) - count(DISTINCT booking_id) AS repeated_ids,
       count(*) FILTER (customer_id IS NULL OR booking_date IS NULL OR amount IS NULL
                        OR booking_type IS NULL OR booking_status IS NULL) AS null_rows,
       count(*) FILTER (least(amount, quantity, discount) < 0) AS negative_rows,
       avg(if(trim(hotel_name, ' ') <> '', 1, 0)) FILTER (booking_type = 'Hotel')
           AS hotel_completeness,
       avg(if(trim(flight_number, ' ') <> '', 1, 0)) FILTER (booking_type = 'Flight')
           AS flight_completeness,
       repeated_ids + null_rows + negative_rows = 0 AND coalesce(hotel_completeness, 1) >= 0.5
           AND coalesce(flight_completeness, 1) >= 0.8 AS passed
FROM booking_feed GROUP BY 1
"""

UNIQUE_BOOKINGS = """
SELECT DISTINCT * FROM booking_feed WHERE booking_id IS NOT NULL
UNION ALL
SELECT * FROM booking_feed WHERE booking_id IS NULL
"""

MATCHED_BOOKINGS = """
SELECT date_str, booking_id, customer_id, booking_type,
       (amount - discount)::DECIMAL(19, 2) AS total_cost, customer_name, email
FROM booking_feed JOIN customer_feed USING (customer_id, date_str)
"""
