"""DuckDB reference queries for the anomaly detection reports."""

from daybook.plans import shared_sql as shared

BATCH_VOLUME_ANOMALY = f"""
WITH sizes AS (
    SELECT 'bookings' AS feed, date_str,
           (SELECT count(*) FROM booking_feed f WHERE f.date_str = b.date_str) AS row_count
    FROM ({shared.FEED_BATCHES}) b
    UNION ALL
    SELECT 'customers', date_str, (SELECT count(*) FROM customer_feed f WHERE f.date_str = b.date_str)
    FROM ({shared.FEED_BATCHES}) b)
SELECT *, CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count > 2 * baseline THEN 'high'
               WHEN 2 * row_count < baseline THEN 'low' ELSE 'normal' END AS verdict
FROM (SELECT *, median(row_count) OVER (PARTITION BY feed ORDER BY date_str
                                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
      FROM sizes)
"""

AMOUNT_DISTRIBUTION_DRIFT = """
WITH amounts AS (FROM booking_feed WHERE booking_type IS NOT NULL AND amount IS NOT NULL),
batches AS (
    SELECT booking_type, date_str, count(*) AS bookings,
           lag(date_str) OVER (PARTITION BY booking_type ORDER BY date_str) AS previous_batch
    FROM amounts GROUP BY 1, 2),
shares AS (
    SELECT b.*, count(*) FILTER (a.date_str = b.date_str) OVER upto / bookings AS own,
           count(*) FILTER (a.date_str <> b.date_str) OVER upto
               / nullif(count(*) OVER pair - bookings, 0) AS earlier
    FROM batches b JOIN amounts a
      ON a.booking_type = b.booking_type AND a.date_str IN (b.date_str, b.previous_batch)
    WINDOW pair AS (PARTITION BY b.booking_type, b.date_str), upto AS (pair ORDER BY amount))
SELECT booking_type, date_str, bookings, previous_batch, max(abs(own - earlier)) AS distance
FROM shares GROUP BY ALL
"""

CROSS_BATCH_REPEATS = """
SELECT * EXCLUDE (booking_id, date_str), min(date_str) AS first_batch, max(date_str) AS last_batch,
       count(DISTINCT date_str) AS batches, count(*) AS row_count
FROM booking_feed GROUP BY ALL HAVING batches > 1
"""

AMOUNT_OUTLIERS = """
WITH priced AS (
    SELECT date_str, booking_id, booking_type,
           if(booking_type = 'Hotel', hotel_name, flight_number) AS product, quantity, amount
    FROM booking_feed
    WHERE booking_type IN ('Hotel', 'Flight') AND trim(product, ' ') <> ''
      AND amount IS NOT NULL AND quantity > 0),
centred AS (
    SELECT *, quantile_disc(amount, 0.5)
                  OVER (PARTITION BY booking_type, product, quantity) AS median_amount
    FROM priced)
SELECT * EXCLUDE (distance), (quantile_disc(distance, 0.5) OVER peers)::DECIMAL(18, 2) AS deviation
FROM (SELECT *, abs(amount::DECIMAL(22, 2) - median_amount) AS distance FROM centred)
WINDOW peers AS (PARTITION BY booking_type, product, quantity)
QUALIFY count(*) OVER peers >= 10 AND deviation > 0 AND distance > 10 * deviation::DECIMAL(22, 2)
"""
