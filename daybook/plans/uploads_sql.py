"""DuckDB reference queries for the jobs that process the offices' CSV uploads."""

from daybook.plans import shared_sql as shared
from daybook.schemas import BOOKINGS, CUSTOMERS, FEEDS, Feed

_DECLARED_TYPES = ", ".join(
    f"('{feed.name}', '{field.name}', '{field.dataType.simpleString()}')"
    for feed in FEEDS
    for field in feed.file_schema
)
_IS_DATE = r"""regexp_full_match(value, '\d{4}-\d\d-\d\d') AND value >= '0001'
              AND TRY_CAST(value AS DATE) IS NOT NULL"""


def _build_typed_select(feed: Feed) -> str:
    columns = ", ".join(
        f"max(if(name = '{field.name}' AND parses, value, NULL))"
        f"::{field.dataType.simpleString()} AS {field.name}"
        for field in feed.file_schema
    )
    return f"""SELECT object_key, office, date_str, {columns}
               FROM cells WHERE kind = '{feed.name}' GROUP BY object_key, office, date_str, line_no"""


# Shared CTEs that parse the raw CSV text into typed ``bookings`` and ``customers`` rows.
PARSED_UPLOADS = rf"""
WITH declared(kind, name, type) AS (VALUES {_DECLARED_TYPES}),
files AS (
    SELECT object_key, csv_text, split_part(object_key, '/', 2) AS office,
           split_part(split_part(object_key, '/', 5), '_', 1) AS kind,
           regexp_extract(object_key, '_([^_]+)\.csv$', 1) AS date_str
    FROM csv_uploads
    WHERE regexp_full_match(object_key,
        'offices/[^/]+/source/(booking-data/bookings|customer-data/customers)_[^_/]+\.csv')),
lines AS (
    SELECT object_key, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line
    FROM (SELECT object_key,
                 regexp_extract_all(csv_text, '(?s)(?:"(?:\\.|[^"\\])*"|[^\r\n])+') AS lines
          FROM files)),
fields AS (
    SELECT object_key, line_no, column_no,
           nullif(if(raw LIKE '"%"', replace(raw[2:-2], '\"', '"'), raw), '') AS value
    FROM (SELECT *, generate_subscripts(raws, 1) AS column_no, unnest(raws) AS raw
          FROM (SELECT object_key, line_no,
                       regexp_extract_all(line || ',', '(?s)("(?:\\.|[^"\\])*"|[^,]*),', 1) AS raws
                FROM lines))),
headers AS (
    SELECT object_key, kind, column_no, coalesce(value, '') AS name
    FROM fields JOIN files USING (object_key) WHERE line_no = 0),
cells AS (
    SELECT object_key, office, date_str, kind, line_no, column_no, name, value, CASE type
        WHEN 'int' THEN regexp_full_match(value, '-?\d+') AND TRY_CAST(value AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(value, '-?\d+') AND TRY_CAST(value AS BIGINT) IS NOT NULL
        WHEN 'decimal(18,2)' THEN regexp_full_match(value, '-?0*\d{{1,16}}(\.\d\d?)?')
        WHEN 'date' THEN {_IS_DATE}
        ELSE true END AS parses
    FROM fields JOIN files USING (object_key)
    LEFT JOIN headers USING (object_key, kind, column_no) LEFT JOIN declared USING (kind, name)
    WHERE line_no > 0),
bookings AS ({_build_typed_select(BOOKINGS)}),
customers AS ({_build_typed_select(CUSTOMERS)})
"""

BOOKING_CSV_INGEST = f"{PARSED_UPLOADS} SELECT * EXCLUDE (office) FROM bookings"

CUSTOMER_CSV_INGEST = f"{PARSED_UPLOADS} SELECT * EXCLUDE (office) FROM customers"

_KEY = "office, date_str"
_PAIRS = f"SELECT {_KEY} FROM files GROUP BY ALL HAVING count(*) = 2"
_RULE_RESULTS = shared.build_rule_results_sql(_PAIRS, "bookings", "customers", _KEY)

CSV_PAIR_REFUSALS = f"""{PARSED_UPLOADS}
SELECT {_KEY}, 'Glue File Check Failure' AS detail_type, 'Missing paired file for ' || date_str AS error
FROM files ANTI JOIN ({_PAIRS}) USING ({_KEY})
UNION ALL
SELECT {_KEY}, 'Glue Data Quality Failure', problem FROM ({shared.build_first_failures_sql(_RULE_RESULTS, _KEY)})
"""

CSV_PAIRS_TO_FACT = f"""{PARSED_UPLOADS}
SELECT office, * EXCLUDE (office)
FROM ({shared.build_totals_sql("bookings", "customers", _KEY)})
SEMI JOIN (SELECT {_KEY} FROM ({_RULE_RESULTS}) GROUP BY ALL HAVING bool_and(passed)) USING ({_KEY})
"""

CSV_DAMAGE_REPORT = f"""{PARSED_UPLOADS},
records AS (
    SELECT object_key, count(*) FILTER (value IS NOT NULL AND NOT parses) AS bad,
           count(*) - (SELECT count(*) FROM headers h WHERE h.object_key = c.object_key) AS surplus
    FROM cells c GROUP BY object_key, line_no)
SELECT f.object_key, f.kind, count(surplus) AS records,
       count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records,
       coalesce(sum(bad), 0)::BIGINT AS bad_values,
       (SELECT count(*) FROM declared d WHERE d.kind = f.kind AND NOT EXISTS (
            FROM headers h WHERE h.object_key = f.object_key AND h.name = d.name)
       )::INT AS missing_columns,
       (SELECT count(*) FROM headers h ANTI JOIN declared USING (kind, name)
        WHERE h.object_key = f.object_key)::INT AS extra_columns
FROM files f LEFT JOIN records USING (object_key)
GROUP BY f.object_key, f.kind
"""

CSV_SCHEMA_DRIFT = rf"""{PARSED_UPLOADS},
inferred AS (
    SELECT object_key, h.kind, column_no::INT AS column_no, h.name AS column_name,
           CASE WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
                WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'decimal'
                WHEN bool_and({_IS_DATE}) FILTER (value IS NOT NULL) THEN 'date'
                ELSE 'string' END AS inferred_type
    FROM headers h LEFT JOIN cells USING (object_key, column_no)
    GROUP BY 1, 2, 3, 4),
usual AS (
    SELECT kind, column_name, inferred_type AS usual_type FROM inferred GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY kind, column_name ORDER BY count(*) DESC, usual_type) = 1)
SELECT object_key, column_no, column_name, inferred_type, usual_type,
       inferred_type <> usual_type AS drifted
FROM inferred JOIN usual USING (kind, column_name)
"""
