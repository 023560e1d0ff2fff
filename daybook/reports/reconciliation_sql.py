"""DuckDB reference SQL for the reconciliation reports."""

from daybook.plans import shared_sql as shared

_KEY = "booking_type, customer_id, date_str"

ORPHAN_BOOKINGS = """
SELECT date_str, booking_id, customer_id, booking_type,
       (amount - discount)::DECIMAL(19, 2) AS total_cost,
       CASE WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN date_str NOT IN (SELECT date_str FROM customer_feed) THEN 'no_customer_rows'
            WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'in_history'
            WHEN customer_id IN (SELECT customer_id FROM customer_feed) THEN 'in_other_batch'
            ELSE 'unknown' END AS reason
FROM booking_feed ANTI JOIN customer_feed USING (customer_id, date_str)
"""

BATCH_RECONCILIATION = """
SELECT date_str, fate, count(*) AS bookings, sum(amount)::DECIMAL(28, 2) AS amount_sum,
       sum(discount)::DECIMAL(28, 2) AS discount_sum,
       sum(amount - discount)::DECIMAL(28, 2) AS cost_sum, sum(quantity)::BIGINT AS quantity_sum
FROM (SELECT *, CASE WHEN NOT EXISTS (FROM customer_feed c WHERE c.customer_id = b.customer_id
                                      AND c.date_str = b.date_str) THEN 'no_customer'
                     WHEN coalesce(quantity, 0) <= 0 THEN 'no_quantity'
                     WHEN booking_type IS NULL THEN 'no_type'
                     WHEN amount - discount IS NULL THEN 'no_cost'
                     ELSE 'counted' END AS fate
      FROM booking_feed b)
GROUP BY 1, 2
"""

FACT_RESEND_DIFFERENCES = f"""
SELECT {_KEY},
       CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'stale'
            ELSE 'changed' END AS change,
       o.total_amount_sum AS old_amount, n.total_amount_sum AS new_amount,
       o.total_quantity_sum AS old_quantity, n.total_quantity_sum AS new_quantity
FROM stored_fact o FULL JOIN ({shared.build_totals_sql()}) n USING ({_KEY})
WHERE date_str IN (SELECT date_str FROM booking_feed INTERSECT SELECT date_str FROM stored_fact)
  AND (old_amount IS DISTINCT FROM new_amount OR old_quantity IS DISTINCT FROM new_quantity)
"""

LATE_BOOKING_RESTATEMENT = r"""
WITH added AS (
    SELECT date_trunc('month', booking_date)::DATE AS booking_month, date_str, count(*) AS bookings,
           coalesce(sum(amount - discount), 0)::DECIMAL(28, 2) AS added_cost
    FROM booking_feed WHERE booking_date IS NOT NULL AND quantity > 0 GROUP BY 1, 2)
SELECT *,
       sum(added_cost) OVER (PARTITION BY booking_month ORDER BY date_str)
           ::DECIMAL(28, 2) AS cost_to_date,
       if(regexp_full_match(date_str, '\d{4}-\d\d-\d\d|\d{8}'),
          date_diff('month', booking_month, try_strptime(date_str, ['%Y-%m-%d', '%Y%m%d'])),
          NULL)::INT AS months_late
FROM added
"""
