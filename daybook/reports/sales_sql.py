"""DuckDB reference SQL for the sales reports."""

BOOKING_MONTH = "date_trunc('month', booking_date)::DATE"
NET_AMOUNT = "coalesce(sum(amount - discount), 0)::DECIMAL(28, 2)"


def latest(column: str) -> str:
    """Build SQL that selects ``column`` from each customer's history row with the latest ``valid_to``."""
    return f"""SELECT customer_id, last({column} ORDER BY valid_to, valid_from, {column}) AS {column}
               FROM stored_customers GROUP BY 1"""


def _build_filtered_cost_sql(condition: str) -> str:
    return f"coalesce(sum(amount - discount) FILTER ({condition}), 0)::DECIMAL(28, 2)"


FACT_ROLLUP = """
SELECT ['batch_type', 'batch', 'type', 'all'][grouping(date_str, booking_type) + 1] AS level,
       date_str, booking_type, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       sum(total_amount_sum)::DECIMAL(28, 2) AS total_amount,
       sum(total_quantity_sum)::BIGINT AS total_quantity
FROM stored_fact GROUP BY CUBE (date_str, booking_type)
"""

REVENUE_BY_REGION = f"""
SELECT if(regexp_full_match(customer_address[-9:], ' [A-Z][A-Z] [0-9]{{5}}'),
          customer_address[-8:-7], 'unknown') AS region,
       booking_type, count(DISTINCT customer_id) AS customers,
       sum(total_amount_sum)::DECIMAL(28, 2) AS total_amount,
       sum(total_quantity_sum)::BIGINT AS total_quantity
FROM stored_fact LEFT JOIN ({latest("customer_address")}) USING (customer_id)
GROUP BY 1, 2
"""

TOP_HOTELS_AND_FLIGHTS = f"""
SELECT booking_month, booking_type,
       row_number() OVER (PARTITION BY booking_month, booking_type ORDER BY net_amount DESC, product)
           ::INT AS place,
       product, bookings, customers, net_amount
FROM (SELECT {BOOKING_MONTH} AS booking_month, booking_type,
             lower(trim(if(booking_type = 'Hotel', hotel_name, flight_number), ' ')) AS product,
             count(*) AS bookings, count(DISTINCT customer_id) AS customers, {NET_AMOUNT} AS net_amount
      FROM booking_feed
      WHERE booking_type IN ('Hotel', 'Flight') AND product <> ''
        AND booking_date IS NOT NULL AND quantity > 0
      GROUP BY 1, 2, 3)
QUALIFY place <= 10
"""

MONTHLY_STATUS_MIX = f"""
SELECT {BOOKING_MONTH} AS booking_month, booking_type, count(*) AS bookings,
       {_build_filtered_cost_sql("booking_status = 'Completed'")} AS completed_cost,
       {_build_filtered_cost_sql("booking_status = 'Pending'")} AS pending_cost,
       {_build_filtered_cost_sql("booking_status = 'Cancelled'")} AS cancelled_cost,
       ({NET_AMOUNT} - completed_cost - pending_cost - cancelled_cost)::DECIMAL(28, 2) AS other_cost,
       count(*) FILTER (booking_status = 'Cancelled') / count(*) AS cancellation_rate,
       count(*) FILTER (amount < discount) AS negative_costs,
       sum(discount) FILTER (amount IS NOT NULL)::DOUBLE
           / nullif(sum(amount) FILTER (discount IS NOT NULL), 0)::DOUBLE AS discount_rate
FROM booking_feed WHERE booking_date IS NOT NULL AND booking_type IS NOT NULL AND quantity > 0
GROUP BY 1, 2
"""

FLIGHT_HOTEL_ATTACH_RATE = f"""
WITH hotel_days AS (
    SELECT DISTINCT customer_id, booking_date FROM booking_feed WHERE booking_type = 'Hotel')
SELECT {BOOKING_MONTH} AS booking_month, count(*) AS flights,
       count(*) FILTER (attached) AS attached_flights, attached_flights / flights AS attach_rate
FROM (SELECT booking_date, EXISTS (FROM hotel_days h WHERE h.customer_id = f.customer_id
                                   AND abs(h.booking_date - f.booking_date) <= 3) AS attached
      FROM booking_feed f
      WHERE booking_type = 'Flight' AND customer_id IS NOT NULL AND booking_date IS NOT NULL)
GROUP BY 1
"""
