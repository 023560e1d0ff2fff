"""Shared SQL fragments for the DuckDB reference queries that define each job's expected output.

They implement the rules as simply as possible, one batch at a time, and share no code with the
Spark jobs they verify.
"""

OPEN_END_SQL = "DATE '9999-12-31'"
ATTRIBUTE_COLUMNS = "customer_name, customer_address, phone_number, email"
VERSION_COLUMNS = f"customer_id, {ATTRIBUTE_COLUMNS}, valid_from"

LANDED_BATCHES = r"""
SELECT regexp_extract(object_key, '_([^_]+)\.csv$', 1) AS date_str,
       min(arrived_at) FILTER (object_key LIKE 'source/booking%') AS bookings_at,
       min(arrived_at) FILTER (object_key LIKE 'source/customer%') AS customers_at
FROM landing_files
WHERE regexp_full_match(
    object_key, 'source/(booking-data/bookings|customer-data/customers)_[^_/]+\.csv')
GROUP BY 1
"""

LEDGER_VERSION_ENTRIES = """
SELECT version_id, unnest(entries) AS date_str, generate_subscripts(entries, 1) AS entry_no
FROM (
    SELECT version_id,
           [(entry ->> '$')
            FOR entry IN json_extract(TRY_CAST(body AS JSON), '$.processed_dates[*]')
            IF json_type(entry) = 'VARCHAR'] AS entries
    FROM ledger_versions)
"""

LEDGER = f"""
SELECT entry_no, date_str FROM ({LEDGER_VERSION_ENTRIES})
WHERE version_id = (SELECT max(version_id) FROM ledger_versions)
"""

BATCH_STATUS = f"""
SELECT *, CASE WHEN bookings_at IS NULL OR customers_at IS NULL THEN 'missing_pair'
               WHEN date_str IN (SELECT date_str FROM ({LEDGER})) THEN 'already_processed'
               ELSE 'ready' END AS status
FROM ({LANDED_BATCHES})
"""

FEED_BATCHES = (
    "SELECT date_str FROM booking_feed UNION SELECT date_str FROM customer_feed"
)

UNIQUE_CUSTOMER_ROWS = """
SELECT * FROM customer_feed
QUALIFY customer_id IS NULL OR count(*) OVER (PARTITION BY customer_id, date_str) = 1
"""

MERGEABLE_ROWS = f"SELECT * FROM ({UNIQUE_CUSTOMER_ROWS}) WHERE valid_from IS NOT NULL"


def build_rule_results_sql(
    batches: str = FEED_BATCHES,
    bookings: str = "booking_feed",
    customers: str = "customer_feed",
    key: str = "date_str",
) -> str:
    """Build a query for the 19 rule results per batch: ordinal, feed, rule, column_name, metric, passed."""

    def build_not_null_rules(*columns: str) -> list[tuple]:
        return [("not_null", c, f"count(*) - count({c})", "= 0") for c in columns]

    def build_size_and_unique_rules(column: str) -> list[tuple]:
        duplicate_count = f"count({column}) - count(DISTINCT {column})"
        return [
            ("size", "", "count(*)", "> 0"),
            ("unique", column, duplicate_count, "= 0"),
        ]

    def build_completeness_rule(
        column: str, booking_type: str, threshold: float
    ) -> tuple:
        completeness = f"avg(if(trim({column}, ' ') <> '', 1, 0)) FILTER (booking_type = '{booking_type}')"
        return "complete", column, completeness, f">= {threshold}"

    booking_rules = [
        *build_size_and_unique_rules("booking_id"),
        *build_not_null_rules(
            "customer_id", "booking_date", "amount", "booking_type", "booking_status"
        ),
        *(
            ("non_negative", column, f"count(*) FILTER ({column} < 0)", "= 0")
            for column in ("amount", "quantity", "discount")
        ),
        build_completeness_rule("hotel_name", "Hotel", 0.5),
        build_completeness_rule("flight_number", "Flight", 0.8),
    ]
    customer_rules = [
        *build_size_and_unique_rules("customer_id"),
        *build_not_null_rules(
            "customer_name", "customer_address", "email", "valid_from", "valid_to"
        ),
    ]
    rules = [("bookings", bookings, *rule) for rule in booking_rules]
    rules += [("customers", customers, *rule) for rule in customer_rules]
    union_sql = " UNION ALL ".join(
        f"""
        SELECT {key}, {ordinal} AS ordinal, '{feed}' AS feed, '{rule_type}' AS rule,
               nullif('{column}', '') AS column_name,
               coalesce(measured, {"NULL" if rule_type == "complete" else 0})::DOUBLE AS metric,
               coalesce(metric {condition}, true) AS passed
        FROM checked
        LEFT JOIN (SELECT {key}, {metric} AS measured FROM {table} GROUP BY {key}) USING ({key})"""
        for ordinal, (feed, table, rule_type, column, metric, condition) in enumerate(
            rules, 1
        )
    )
    return f"WITH checked AS ({batches}) {union_sql}"


def build_first_failures_sql(results: str, key: str = "date_str") -> str:
    """Build a query for each batch's first failure in ``build_rule_results_sql``, described in ``problem``."""
    return f"""
    SELECT {key},
           if(feed = 'bookings', 'Booking', 'Customer') || ' Data Check Failed: ' || CASE rule
               WHEN 'size' THEN 'Size is 0'
               WHEN 'unique' THEN column_name || ' is not unique'
               WHEN 'not_null' THEN column_name || ' has null values'
               WHEN 'non_negative' THEN column_name || ' has negative values'
               ELSE printf('%s completeness is %.2f%%', column_name,
                           round_even(round(metric * 10000, 8), 0) / 100)
           END AS problem
    FROM ({results})
    WHERE NOT passed
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ordinal) = 1"""


def build_valid_batches_sql(batches: str = FEED_BATCHES, **feeds: str) -> str:
    """Build a query for the batches that pass validation; ``feeds`` is passed to ``build_rule_results_sql``."""
    return f"SELECT date_str FROM ({build_rule_results_sql(batches, **feeds)}) GROUP BY 1 HAVING bool_and(passed)"


def build_status_filter_sql(status: str) -> str:
    """Build a query for the landed batches with the given status."""
    return f"SELECT date_str FROM ({BATCH_STATUS}) WHERE status = '{status}'"


VALID_BATCHES = build_valid_batches_sql()

ACCEPTED_BATCHES = build_valid_batches_sql(build_status_filter_sql("ready"))


def build_totals_sql(
    bookings: str = "booking_feed",
    customers: str = "customer_feed",
    key: str = "date_str",
    more: str = "",
) -> str:
    """Build a query that aggregates bookings into fact rows; ``more`` adds measures after the standard two."""
    return f"""
    SELECT booking_type, customer_id, {key},
           sum(amount::DECIMAL(19, 2) - discount)::DECIMAL(18, 2) AS total_amount_sum,
           sum(quantity)::BIGINT AS total_quantity_sum, {more}
    FROM {bookings} SEMI JOIN {customers} USING (customer_id, {key})
    WHERE booking_type IS NOT NULL AND quantity > 0
    GROUP BY ALL"""


def build_fact_upsert_sql(batches: str = FEED_BATCHES, **feeds: str) -> str:
    """Build a query for the fact table after upserting the batches; ``feeds`` is passed to ``build_totals_sql``."""
    return f"""
    WITH fresh AS (SELECT * FROM ({build_totals_sql(**feeds)}) WHERE date_str IN ({batches}))
    SELECT * FROM fresh
    UNION ALL BY NAME
    SELECT * FROM stored_fact ANTI JOIN fresh USING (booking_type, customer_id, date_str)"""


def build_history_states_cte(
    batches: str,
    incoming: str = "SELECT * FROM customer_feed",
    start: str = "SELECT * FROM stored_customers",
    order: str = "date_str",
    reopen: bool = False,
    differs: str = "<>",
) -> str:
    """Build a WITH clause where ``steps`` numbers the batches and ``states`` holds the history after each step.

    Each state includes a sentinel row (``real`` is false) so the recursion continues when the history is empty.
    """
    tracked_columns = (
        "customer_name",
        "customer_address",
        "phone_number",
        "email",
        "valid_from",
    )
    has_changed = " OR ".join(
        f"s.{column} {differs} i.{column}" for column in tracked_columns
    )
    new_valid_to = f"if({has_changed}, i.valid_from, s.valid_to)"
    stored_columns, incoming_columns = (
        ", ".join(f"{t}.{c}" for c in VERSION_COLUMNS.split(", ")) for t in "si"
    )
    return f"""
    WITH RECURSIVE
    steps AS MATERIALIZED (SELECT date_str, row_number() OVER (ORDER BY {order}) AS step FROM ({batches})),
    incoming AS MATERIALIZED (SELECT * FROM ({incoming}) JOIN steps USING (date_str)),
    states AS (
        (SELECT 0::BIGINT AS step, true AS real, {VERSION_COLUMNS}, valid_to FROM ({start})
         UNION ALL BY NAME SELECT 0::BIGINT AS step, false AS real)
        UNION ALL
        (SELECT s.step + 1, s.real, {stored_columns}, coalesce(i.valid_from, s.valid_to)
         FROM states s LEFT JOIN incoming i
           ON i.step = s.step + 1 AND i.customer_id = if(s.valid_to = {OPEN_END_SQL}, s.customer_id, NULL)
              AND ({has_changed})
         WHERE s.step < (SELECT count(*) FROM steps)
         UNION ALL
         SELECT i.step, true, {incoming_columns}, {OPEN_END_SQL}
         FROM incoming i
         JOIN (SELECT step FROM states WHERE NOT real) now ON i.step = now.step + 1
         ANTI JOIN (SELECT * FROM states WHERE valid_to = {OPEN_END_SQL}) s
           ON s.customer_id = i.customer_id AND {new_valid_to if reopen else "s.valid_to"} = {OPEN_END_SQL}))
    """


def build_history_merge_sql(batches: str, **merge_options) -> str:
    """Build a query for the final history state of ``build_history_states_cte``."""
    return f"""{build_history_states_cte(batches, **merge_options)}
    SELECT {VERSION_COLUMNS}, valid_to FROM states WHERE real AND step = (SELECT count(*) FROM steps)"""
