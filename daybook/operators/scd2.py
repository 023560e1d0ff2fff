"""Merge daily customer files into a type 2 slowly changing dimension (SCD2) history.

A batch's result depends on earlier batches, but only for the same customer. A backlog therefore
does not need a merge per batch: each customer's incoming rows, at most one per batch, are sorted
and applied in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.alerts import MERGE_FAILURE
from daybook.operators.partitioning import skew_join
from daybook.operators.quarantine import find_duplicate_ids
from daybook.schemas import HISTORY_SCHEMA, OPEN_END_DATE

# A change in any tracked column closes the current version.
ATTRIBUTE_COLUMNS = ("customer_name", "customer_address", "phone_number", "email")
TRACKED_COLUMNS = (*ATTRIBUTE_COLUMNS, "valid_from")
IS_OPEN = f"valid_to <=> DATE '{OPEN_END_DATE}'"


@dataclass(frozen=True)
class MergeRule:
    """Options that control how a merge detects and applies customer changes.

    By default a change only closes the open row, and the next batch containing the customer opens the
    new version. With ``reopen``, the same batch opens it. Changes to or from null are ignored unless
    ``null_safe`` is set.
    """

    reopen: bool = False
    null_safe: bool = False

    def closes(self, version: Column, update: Column) -> Column:
        """Return whether an update closes an open version. Both are structs with the tracked columns."""
        change_conditions = (
            (
                ~version[name].eqNullSafe(update[name])
                if self.null_safe
                else version[name] != update[name]
            )
            for name in TRACKED_COLUMNS
        )
        return reduce(or_, change_conditions) & (
            update["valid_from"] != F.lit(OPEN_END_DATE)
        )


CLOSE_ONLY = MergeRule()
CLOSE_AND_OPEN = MergeRule(reopen=True)


def exclude_duplicate_ids(customers: DataFrame) -> DataFrame:
    """Keep the rows whose id is null or unique within its batch."""
    return customers.join(
        find_duplicate_ids(customers, "customer_id"),
        ["customer_id", "date_str"],
        "left_anti",
    )


def filter_mergeable_rows(customers: DataFrame) -> DataFrame:
    """Drop rows with a duplicate id or null valid_from so that unvalidated batches can be merged."""
    return exclude_duplicate_ids(customers).filter("valid_from IS NOT NULL")


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_open_rows(
    open_rows: DataFrame,
    incoming: DataFrame,
    rule: MergeRule = CLOSE_ONLY,
    sequence_column: str = "date_str",
) -> DataFrame:
    """Apply incoming batches to a history's open rows in ``sequence_column`` order.

    Returns the existing rows, some now closed, and the inserted rows. ``added_in`` and ``closed_in`` hold
    the sequence value of the batch that inserted or closed each row. ``incoming`` must have passed
    validation or ``filter_mergeable_rows``, which limits each customer to one update per batch; a
    duplicate id fails the merge. A corrupt history may contain any number of existing rows per customer,
    so they are never collected into an array: each is compared with the updates independently.
    """
    id_not_null = "customer_id IS NOT NULL"
    id_is_null = "customer_id IS NULL"
    open_rows = open_rows.select("customer_id", *TRACKED_COLUMNS)
    incoming = incoming.select(
        "customer_id", F.col(sequence_column).alias("step"), *TRACKED_COLUMNS
    )

    updates = _collect_ordered_updates(incoming.filter(id_not_null))
    closing_updates = F.filter(
        "updates", lambda update: rule.closes(F.struct(*TRACKED_COLUMNS), update)
    )
    existing_versions = skew_join(
        open_rows.filter(id_not_null), updates, ["customer_id"], "left"
    ).select("customer_id", *TRACKED_COLUMNS, F.get(closing_updates, 0).alias("closer"))
    close_status = existing_versions.groupBy("customer_id").agg(
        F.expr("bool_or(closer IS NULL) AS stays_open"),
        F.expr("max(closer.step) AS vacated_in"),
    )
    new_versions = _build_new_versions(
        updates.join(close_status, "customer_id", "left"), rule
    )
    return _union(
        [
            existing_versions,
            new_versions,
            open_rows.filter(id_is_null),
            incoming.filter(id_is_null),
        ]
    ).selectExpr(
        "customer_id",
        *TRACKED_COLUMNS,
        f"coalesce(closer.valid_from, DATE '{OPEN_END_DATE}') AS valid_to",
        "step AS added_in",
        "closer.step AS closed_in",
    )


def _collect_ordered_updates(incoming: DataFrame) -> DataFrame:
    """Collect each customer's rows into an ``updates`` array sorted by ``step``."""
    has_unique_steps = F.expr("size(array_distinct(updates.step)) = size(updates)")
    error_message = F.format_string(
        "merge refused, customer %d occurs twice in one batch", "customer_id"
    )
    return (
        incoming.groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("step", *TRACKED_COLUMNS))).alias(
                "updates"
            )
        )
        .filter(F.assert_true(has_unique_steps, error_message).isNull())
    )


def _build_new_versions(customers: DataFrame, rule: MergeRule) -> DataFrame:
    """Build new versions from the updates that apply once all of a customer's existing rows are closed."""
    last_close_step = F.col("vacated_in")

    def is_after_last_close(update: Column) -> Column:
        is_later = (
            update["step"] >= last_close_step
            if rule.reopen
            else update["step"] > last_close_step
        )
        return last_close_step.isNull() | is_later

    def apply_update(acc: Column, update: Column) -> Column:
        # Entries alternate between the update that opened a version and the update that closed it.
        change_events = F.array_repeat(update, 2 if rule.reopen else 1)
        return (
            F.when(F.size(acc) % 2 == 0, F.concat(acc, F.array(update)))
            .when(
                rule.closes(F.element_at(acc, -1), update), F.concat(acc, change_events)
            )
            .otherwise(acc)
        )

    events = F.aggregate(
        F.filter("updates", is_after_last_close), F.slice("updates", 1, 0), apply_update
    )
    return (
        customers.filter("stays_open IS NOT TRUE")
        .select("customer_id", events.alias("turns"))
        .select(
            "customer_id", "turns", F.posexplode_outer("turns").alias("turn", "opener")
        )
        .filter("turn % 2 = 0")
        .select("customer_id", "opener.*", F.expr("get(turns, turn + 1) AS closer"))
    )


def merge_history(
    history: DataFrame,
    incoming: DataFrame,
    rule: MergeRule = CLOSE_ONLY,
    sequence_column: str = "date_str",
) -> DataFrame:
    """Return the full history after ``merge_open_rows``. Closed rows pass through without a shuffle."""
    merged_df = merge_open_rows(
        history.filter(IS_OPEN), incoming, rule, sequence_column
    )
    return history.filter(f"NOT ({IS_OPEN})").unionByName(
        merged_df.select(HISTORY_SCHEMA.names)
    )


def merge_metrics(
    history: DataFrame,
    customers: DataFrame,
    merged_df: DataFrame,
    sequence_column: str = "date_str",
) -> DataFrame:
    """Compute total and open history row counts before and after each batch's merge, and flag anomalies.

    ``history`` is the table before the first batch, and ``merged_df`` is the result of ``merge_open_rows``.
    A merge can insert at most one row per incoming row; anything more is flagged as an ``anomaly``.
    """
    count_deltas = [
        customers.selectExpr(f"{sequence_column} AS step", "date_str", "1 AS incoming"),
        history.selectExpr("1 AS added", f"CAST({IS_OPEN} AS INT) AS opened"),
        merged_df.filter("added_in IS NOT NULL").selectExpr(
            "added_in AS step", "1 AS added", "1 AS opened"
        ),
        merged_df.filter("closed_in IS NOT NULL").selectExpr(
            "closed_in AS step", "-1 AS opened"
        ),
    ]
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("incoming", "added", "opened")
    ]
    # The unpartitioned window has only one row per batch. Existing rows have a null step and sort first.
    running_window = Window.orderBy(F.col("step").asc_nulls_first())
    return (
        _union(count_deltas)
        .groupBy("step", "date_str")
        .agg(*sum_exprs)
        .groupBy("step")
        .agg(F.max("date_str").alias("date_str"), *sum_exprs)
        .withColumns(
            {
                "total": F.sum("added").over(running_window),
                "active": F.sum("opened").over(running_window),
            }
        )
        .filter("step IS NOT NULL")
        .selectExpr(
            "date_str",
            "incoming AS customer_count",
            "total - added AS row_count_before",
            "active - opened AS active_before",
            "total AS row_count_after",
            "active AS active_after",
            "total - added + incoming AS expected_max",
            "added > incoming AS anomaly",
        )
    )


def find_merge_conflicts(open_rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the duplicate ids in each batch that would make its merge ambiguous or insert a customer twice.

    An id is ambiguous if it is duplicated in the batch and has an open row, because no rule determines
    which incoming row should close it. A batch with an ambiguous id gets ``status`` 'failed'.
    """
    id_counts = customers.groupBy("date_str", "customer_id").count()
    is_duplicate = F.expr("customer_id IS NOT NULL AND count > 1")
    # Non-duplicate ids only contribute to the row count, so aggregate them into one row per batch.
    grouped_ids = id_counts.groupBy(
        "date_str", F.when(is_duplicate, F.col("customer_id")).alias("customer_id")
    )
    open_ids = (
        open_rows.select("customer_id")
        .distinct()
        .withColumn("has_open_row", F.lit(True))
    )
    has_ambiguous_ids = F.col("ambiguous_customers") > 0
    return (
        grouped_ids.agg(F.sum("count").alias("count"))
        .join(open_ids, "customer_id", "left")
        .groupBy("date_str")
        .agg(
            F.sum("count").alias("source_rows"),
            F.count("has_open_row").alias("ambiguous_customers"),
            F.expr("count(customer_id) - count(has_open_row) AS double_inserts"),
        )
        .withColumn(
            "status", F.when(has_ambiguous_ids, "failed").otherwise("mergeable")
        )
        .withColumn("detail_type", F.when(has_ambiguous_ids, MERGE_FAILURE))
    )
