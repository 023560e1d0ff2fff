"""DuckDB reference queries for the customer value reports."""

from daybook.reports.sales_sql import BOOKING_MONTH, NET_AMOUNT, latest


def _build_score_sql(column: str) -> str:
    return f"(1 + 5 * (rank() OVER (ORDER BY {column}) - 1) // count(*) OVER ())::INT"


CUSTOMER_RUNNING_TOTALS = """
SELECT *, (sum(batch_amount) OVER w)::DECIMAL(28, 2) AS amount_to_date,
       (sum(batch_quantity) OVER w)::BIGINT AS quantity_to_date, lag(date_str) OVER w AS previous_batch
FROM (SELECT customer_id, date_str, coalesce(sum(total_amount_sum), 0)::DECIMAL(28, 2) AS batch_amount,
             sum(total_quantity_sum)::BIGINT AS batch_quantity
      FROM stored_fact GROUP BY 1, 2)
WINDOW w AS (PARTITION BY customer_id ORDER BY date_str)
"""

TOP_CUSTOMERS_BY_TYPE = f"""
SELECT booking_type,
       row_number() OVER (PARTITION BY booking_type ORDER BY total_amount DESC, customer_id)
           ::INT AS place,
       customer_id, customer_name, total_amount, total_quantity
FROM (SELECT booking_type, customer_id,
             coalesce(sum(total_amount_sum), 0)::DECIMAL(28, 2) AS total_amount,
             sum(total_quantity_sum)::BIGINT AS total_quantity
      FROM stored_fact GROUP BY 1, 2)
LEFT JOIN ({latest("customer_name")}) USING (customer_id)
QUALIFY place <= 100
"""

CUSTOMER_RFM_SCORES = f"""
SELECT *, {_build_score_sql("last_booking")} AS recency_score, {_build_score_sql("bookings")} AS frequency_score,
       {_build_score_sql("net_amount")} AS monetary_score
FROM (SELECT customer_id, max(booking_date) AS last_booking, count(*) AS bookings, {NET_AMOUNT} AS net_amount
      FROM booking_feed WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL AND quantity > 0
      GROUP BY 1)
"""

COHORT_RETENTION = f"""
WITH dated AS (
    SELECT customer_id, {BOOKING_MONTH} AS m, min(m) OVER (PARTITION BY customer_id) AS cohort_month
    FROM booking_feed WHERE customer_id IS NOT NULL AND booking_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, m)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month) GROUP BY 1, 2, cohort_size
"""
