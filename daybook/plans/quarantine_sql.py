"""DuckDB reference queries for quarantined rows."""

BOOKING_ROW_QUARANTINE = """
SELECT *, concat_ws(',',
    if(count(booking_id) OVER (PARTITION BY date_str, booking_id) > 1, 'repeated:booking_id', NULL),
    if(customer_id IS NULL, 'null:customer_id', NULL),
    if(booking_date IS NULL, 'null:booking_date', NULL),
    if(amount IS NULL, 'null:amount', NULL),
    if(booking_type IS NULL, 'null:booking_type', NULL),
    if(booking_status IS NULL, 'null:booking_status', NULL),
    if(amount < 0, 'negative:amount', NULL),
    if(quantity < 0, 'negative:quantity', NULL),
    if(discount < 0, 'negative:discount', NULL)) AS reasons
FROM booking_feed QUALIFY reasons <> ''
"""

CUSTOMER_ROW_QUARANTINE = """
SELECT *, concat_ws(',',
    if(count(customer_id) OVER (PARTITION BY date_str, customer_id) > 1,
       'repeated:customer_id', NULL),
    if(customer_id IS NULL, 'null:customer_id', NULL),
    if(customer_name IS NULL, 'null:customer_name', NULL),
    if(customer_address IS NULL, 'null:customer_address', NULL),
    if(email IS NULL, 'null:email', NULL),
    if(valid_from IS NULL, 'null:valid_from', NULL),
    if(valid_to IS NULL, 'null:valid_to', NULL)) AS reasons
FROM customer_feed QUALIFY reasons <> ''
"""
