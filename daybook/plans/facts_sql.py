"""DuckDB reference queries for the fact table jobs."""

from daybook.plans import shared_sql as shared

_KEY = "booking_type, customer_id, date_str"
_CANCELLED_AMOUNT = """coalesce(sum(amount - discount) FILTER (booking_status = 'Cancelled'), 0)
                ::DECIMAL(18, 2) AS cancelled_amount_sum"""

# Excludes ingestion_time, which differs between runs.
ENRICHED_BOOKINGS = """
SELECT b.*, c.* EXCLUDE (customer_id, date_str)
FROM booking_feed b JOIN customer_feed c ON b.customer_id = c.customer_id AND b.date_str = c.date_str
"""

FACT_AGGREGATE = shared.build_totals_sql()

FACT_UPSERT = f"""
WITH fresh AS ({shared.build_totals_sql()})
SELECT *, 'updated' AS action FROM fresh SEMI JOIN stored_fact USING ({_KEY})
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN stored_fact USING ({_KEY})
UNION ALL SELECT *, 'kept' FROM stored_fact ANTI JOIN fresh USING ({_KEY})
"""

FACT_SCHEMA_EVOLUTION = f"""
WITH fresh AS ({shared.build_totals_sql(more=_CANCELLED_AMOUNT)})
SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM stored_fact ANTI JOIN fresh USING ({_KEY})
"""

FACT_LATE_CUSTOMER_RECOVERY = f"""
SELECT *, (SELECT min(c.date_str) FROM customer_feed c
           WHERE c.customer_id = held.customer_id AND c.date_str > held.date_str) AS released_in
FROM (SELECT {_KEY}, sum(amount - discount)::DECIMAL(18, 2) AS total_amount_sum,
             sum(quantity)::BIGINT AS total_quantity_sum
      FROM booking_feed ANTI JOIN customer_feed USING (customer_id, date_str)
      WHERE booking_type IS NOT NULL AND customer_id IS NOT NULL AND quantity > 0
      GROUP BY ALL) held
"""
