"""Data quality validation: nineteen rules, evaluated for any number of batches in one scan per feed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.alerts import FILE_CHECK_FAILURE, LEDGER_FAILURE, QUALITY_FAILURE
from daybook.operators.batches import ALREADY_PROCESSED, MISSING_PAIR
from daybook.schemas import BOOKINGS, CUSTOMERS, Feed

# Columns checked by the rules, listed in evaluation order.
REQUIRED_COLUMNS = {
    BOOKINGS: (
        "customer_id",
        "booking_date",
        "amount",
        "booking_type",
        "booking_status",
    ),
    CUSTOMERS: ("customer_name", "customer_address", "email", "valid_from", "valid_to"),
}
NON_NEGATIVE_COLUMNS = {BOOKINGS: ("amount", "quantity", "discount"), CUSTOMERS: ()}


@dataclass(frozen=True)
class Rule:
    """A batch-level data quality check, expressed in SQL.

    ``counts`` maps count names to row predicates. ``metric``, ``passed`` and ``problem``
    (the failure message) are SQL expressions over those counts.
    """

    feed: Feed
    kind: str
    column: str | None
    counts: Mapping[str, str]
    metric: str
    passed: str
    problem: str


def has_rows(feed: Feed) -> Rule:
    """Build a rule requiring the file to contain at least one record."""
    row_count = f"{feed.name}_rows"
    return Rule(
        feed,
        "size",
        None,
        {row_count: "true"},
        row_count,
        f"{row_count} > 0",
        "'Size is 0'",
    )


def get_distinct_count_name(feed: Feed) -> str:
    """Return the column name of a feed's distinct id count, the only count not defined by a predicate."""
    return f"{feed.name}_distinct_ids"


def unique_ids(feed: Feed) -> Rule:
    """Build a rule requiring unique ids. Null ids do not count as duplicates."""
    column = feed.id_column
    id_count = f"{feed.name}_ids"
    duplicate_count = f"{id_count} - {get_distinct_count_name(feed)}"
    count_conditions = {id_count: f"{column} IS NOT NULL"}
    error_message = f"'{column} is not unique'"
    return Rule(
        feed,
        "unique",
        column,
        count_conditions,
        duplicate_count,
        f"{duplicate_count} = 0",
        error_message,
    )


def not_null(feed: Feed, column: str) -> Rule:
    """Build a rule requiring the column to have no nulls."""
    null_count = f"{feed.name}_null_{column}"
    error_message = f"'{column} has null values'"
    return Rule(
        feed,
        "not_null",
        column,
        {null_count: f"{column} IS NULL"},
        null_count,
        f"{null_count} = 0",
        error_message,
    )


def non_negative(feed: Feed, column: str) -> Rule:
    """Build a rule requiring the column to have no negative values."""
    negative_count = f"{feed.name}_negative_{column}"
    error_message = f"'{column} has negative values'"
    return Rule(
        feed,
        "non_negative",
        column,
        {negative_count: f"{column} < 0"},
        negative_count,
        f"{negative_count} = 0",
        error_message,
    )


def has_min_completeness(column: str, booking_type: str, percent: int) -> Rule:
    """Build a rule requiring a non-blank ``column`` in at least ``percent`` of bookings of the given type.

    The check uses integer arithmetic, so a batch exactly at the threshold passes.
    """
    total_count = f"bookings_need_{column}"
    populated_count = f"bookings_have_{column}"
    type_filter = f"booking_type = '{booking_type}'"
    completeness_pct = f"CAST(bround(CAST({populated_count} AS DECIMAL(18, 0)) * 100 / {total_count}, 2) AS STRING)"
    return Rule(
        BOOKINGS,
        "complete",
        column,
        counts={
            total_count: type_filter,
            populated_count: f"{type_filter} AND trim({column}) != ''",
        },
        metric=f"try_divide({populated_count}, {total_count})",
        passed=f"{populated_count} * 100 >= {total_count} * {percent}",
        problem=f"'{column} completeness is ' || {completeness_pct} || '%'",
    )


HOTEL_NAME_RULE = has_min_completeness("hotel_name", "Hotel", percent=50)
FLIGHT_NUMBER_RULE = has_min_completeness("flight_number", "Flight", percent=80)

# Order matters: a rejected batch is reported under the first rule it fails.
RULES = (
    has_rows(BOOKINGS),
    unique_ids(BOOKINGS),
    *(not_null(BOOKINGS, column) for column in REQUIRED_COLUMNS[BOOKINGS]),
    *(non_negative(BOOKINGS, column) for column in NON_NEGATIVE_COLUMNS[BOOKINGS]),
    HOTEL_NAME_RULE,
    FLIGHT_NUMBER_RULE,
    has_rows(CUSTOMERS),
    unique_ids(CUSTOMERS),
    *(not_null(CUSTOMERS, column) for column in REQUIRED_COLUMNS[CUSTOMERS]),
)


def compute_partial_counts(
    df: DataFrame,
    id_column: str,
    count_conditions: Mapping[str, str],
    batch_key: Sequence[str],
) -> DataFrame:
    """Aggregate counts per batch and block of 64 consecutive ids, with a bitmap of the ids in ``id_bits``.

    The bitmap gives an exact distinct count. Ids are sequential, so this shuffles up to 64 times
    fewer rows than ``count_distinct`` would, and a large batch is distributed across its blocks.
    """
    id_block = F.expr(f"shiftright({id_column}, 6) AS id_block")
    return df.groupBy(*batch_key, id_block).agg(
        F.expr(f"bit_or(shiftleft(1L, CAST({id_column} & 63 AS INT))) AS id_bits"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ),
    )


@dataclass(frozen=True)
class QualityValidator:
    """Validates batches, identified by ``batch_key``, against an ordered list of rules."""

    rules: Sequence[Rule] = RULES
    batch_key: Sequence[str] = ("date_str",)

    def report(self, bookings: DataFrame, customers: DataFrame) -> DataFrame:
        """Return one row per rule for each batch in either feed, with the metric and pass/fail result."""
        ordinals = [str(ordinal) for ordinal in range(1, len(self.rules) + 1)]
        result_structs = (
            f"""named_struct(
                'ordinal', {ordinal}, 'feed', '{rule.feed.name}', 'rule', '{rule.kind}',
                'column_name', nullif('{rule.column or ""}', ''),
                'metric', CAST({rule.metric} AS DOUBLE), 'passed', {rule.passed})"""
            for ordinal, rule in zip(ordinals, self.rules, strict=True)
        )
        return (
            self._measure(bookings, customers)
            .withColumn("first_broken", self._first_broken(ordinals))
            .selectExpr(
                *self.batch_key,
                f"inline(array({', '.join(result_structs)}))",
                "first_broken",
            )
            .withColumn("first_failure", F.expr("ordinal <=> first_broken"))
            .drop("first_broken")
        )

    def verdicts(
        self, batches: DataFrame, bookings: DataFrame, customers: DataFrame
    ) -> DataFrame:
        """Return ``detail_type`` and ``error`` for each batch's first failed check, or nulls if all pass.

        ``batches`` contains the batch key and a ``status`` as produced by ``with_status``. The file pair
        is checked first, then the ledger, then the rules.
        """
        status = F.col("status")
        batch_date = F.col("date_str")
        is_unpaired = status == MISSING_PAIR
        is_processed = status == ALREADY_PROCESSED
        error_messages = [
            f"'{rule.feed.label} Data Check Failed: ' || {rule.problem}"
            for rule in self.rules
        ]
        error = (
            F.when(
                is_unpaired, F.format_string("Missing paired file for %s", batch_date)
            )
            .when(
                is_processed,
                F.format_string("File pair for %s already processed", batch_date),
            )
            .otherwise(self._first_broken(error_messages))
        )
        detail_type = (
            F.when(is_unpaired, FILE_CHECK_FAILURE)
            .when(is_processed, LEDGER_FAILURE)
            .when(F.col("error").isNotNull(), QUALITY_FAILURE)
        )
        return (
            batches.join(
                self._measure(bookings, customers), list(self.batch_key), "left"
            )
            .fillna(0)
            .select(*self.batch_key, "status", error.alias("error"))
            .select(*self.batch_key, detail_type.alias("detail_type"), "error")
        )

    def _measure(self, bookings: DataFrame, customers: DataFrame) -> DataFrame:
        """Compute all counts required by the rules, with one row per batch in either feed."""
        partial_counts = self._tally(BOOKINGS, bookings).unionByName(
            self._tally(CUSTOMERS, customers), allowMissingColumns=True
        )
        count_columns = [
            name for name in partial_counts.columns if name not in self.batch_key
        ]
        return partial_counts.groupBy(*self.batch_key).agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns)
        )

    def _tally(self, feed: Feed, df: DataFrame) -> DataFrame:
        feed_rules = [rule for rule in self.rules if rule.feed is feed]
        count_conditions = {
            name: condition
            for rule in feed_rules
            for name, condition in rule.counts.items()
        }
        partial_counts = compute_partial_counts(
            df, feed.id_column, count_conditions, self.batch_key
        )
        return partial_counts.withColumn(
            get_distinct_count_name(feed), F.bit_count("id_bits")
        ).drop("id_block", "id_bits")

    def _first_broken(self, result_exprs: Sequence[str]) -> Column:
        """The outcome, a SQL expression, that is listed for the first broken rule, or null."""
        when_clauses = (
            f"WHEN NOT ({rule.passed}) THEN {result_expr}"
            for rule, result_expr in zip(self.rules, result_exprs, strict=True)
        )
        return F.expr(f"CASE {' '.join(when_clauses)} END")
