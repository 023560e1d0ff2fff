"""DuckDB SQL equivalents of the final output of the file arrival streams."""

from daybook.plans import shared_sql as shared
from daybook.plans.uploads_sql import PARSED_UPLOADS

PAIR_READINESS = r"""
WITH announced AS (
    SELECT received_at, unnest(regexp_extract(
        TRY_CAST(payload AS JSON) ->> '$.Records[0].s3.object.key',
        '(?s)^(|.*/)source/(booking-data/bookings|customer-data/customers)_([^_/]+)\.csv$',
        ['prefix', 'file', 'date_str']))
    FROM arrival_events)
SELECT prefix, date_str,
       min(received_at) FILTER (file LIKE 'booking%') AS bookings_at,
       min(received_at) FILTER (file LIKE 'customer%') AS customers_at,
       if(count(DISTINCT file) = 2, greatest(bookings_at, customers_at), NULL) AS ready_at,
       if(count(DISTINCT file) = 2, 'ready', 'missing_pair') AS status
FROM announced WHERE date_str <> '' GROUP BY 1, 2
"""

EVENT_DRIVEN_HISTORY = shared.build_history_merge_sql(
    f"""FROM ({PAIR_READINESS})
        WHERE prefix = '' AND status = 'ready' AND date_str IN ({shared.VALID_BATCHES})
          AND date_str NOT IN (SELECT date_str FROM ({shared.LEDGER}))""",
    order="ready_at, date_str",
)

LANDED_RECORDS = f"""{PARSED_UPLOADS}
SELECT kind, date_str, count(DISTINCT object_key) AS files, count(*) AS records,
       count(DISTINCT customer_id) AS customers, sum(amount)::DECIMAL(28, 2) AS amount_sum
FROM (SELECT 'bookings' AS kind, * FROM bookings
      UNION ALL BY NAME SELECT 'customers' AS kind, * FROM customers)
GROUP BY 1, 2
"""
