"""Poll a landing directory and load each new or modified file pair.

Spark's file stream source processes each path only once and skips empty files. Changes are instead
detected by comparing the directory listing (two files per day) with the previous one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.batches import ALREADY_PROCESSED
from daybook.operators.facts import build_fact_rows
from daybook.plans.daily_load import DailyLoad, Outcome, ReadResult
from daybook.schemas import INT, LONG, MONEY_TOTAL, TEXT, build_schema
from daybook.sources.datasets import create_dataframe
from daybook.sources.scratch import interim_results
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse

LOADED = "loaded"
REFUSED = "refused"
EMPTY = "empty"
LOAD_ATTEMPTS_SCHEMA = build_schema(
    delivery=INT,
    date_str=TEXT,
    bookings=LONG,
    customers=LONG,
    outcome=TEXT,
    loaded_amount=MONEY_TOTAL,
)


def get_load_attempts_table(warehouse: Warehouse) -> Table:
    """Return the audit table with one row per attempt to load a batch's new or changed files."""
    return warehouse.table("load_attempts", schema=LOAD_ATTEMPTS_SCHEMA)


def mark_attempted(warehouse: Warehouse, batch: str, signature: str) -> None:
    """Make ``load_changed_batches`` skip a batch for as long as its files match this signature."""
    attempts = get_load_attempts_table(warehouse)
    attempts.note({"tried": {**attempts.notes.get("tried", {}), batch: signature}})


def load_changed_batches(job: DailyLoad) -> Outcome:
    """Try to load each complete file pair added or changed since the last call, and record the attempt.

    Unchanged files are not read, whether their batch was loaded or rejected. An unpaired file is
    skipped until its counterpart arrives.
    """
    attempts = get_load_attempts_table(job.warehouse)
    is_paired, signatures = job.landed_with_stamps()
    attempted = attempts.notes.get("tried", {})
    delivery_id = attempts.notes.get("deliveries", 0) + 1
    changed = {
        batch: sig
        for batch, sig in signatures.items()
        if is_paired[batch] and attempted.get(batch) != sig
    }
    if not changed:
        return Outcome([], {})

    # If a previous call stopped between committing a load and recording the attempt, its batches are
    # still marked as "loading" in the table metadata.
    processed = job.settled_ledger().batches
    interrupted = attempts.notes.get("loading", {})
    unrecorded = [
        batch
        for batch in changed
        if batch in processed and interrupted.get(batch) == changed[batch]
    ]
    with interim_results():
        with job.failures.running(changed):
            read_result = job.read(list(changed))
        validation = job.admit(
            {batch: True for batch in changed if batch not in unrecorded},
            changed,
            read_result,
        )
        loaded = [*unrecorded, *validation.accepted]
        attempts.note({"loading": {batch: changed[batch] for batch in loaded}})
        job.commit(validation)

        outcomes = {
            batch: ALREADY_PROCESSED if batch in processed else REFUSED
            for batch in changed
        }
        rows = _build_attempt_rows(
            delivery_id, outcomes | dict.fromkeys(loaded, LOADED), read_result
        )
        attempts.write(
            rows,
            notes={
                "tried": attempted | changed,
                "deliveries": delivery_id,
                "loading": {},
            },
        )
    return Outcome(loaded, validation.refused)


def _build_attempt_rows(
    delivery_id: int, outcomes: Mapping[str, str], read_result: ReadResult
) -> DataFrame:
    """Build one load attempt row per batch. Row counts are null for batches with unreadable files."""
    facts = build_fact_rows(
        *read_result.of(
            [batch for batch, outcome in outcomes.items() if outcome == LOADED]
        )
    )
    rows = create_dataframe(
        facts.sparkSession, outcomes.items(), build_schema(date_str=TEXT, outcome=TEXT)
    )
    is_readable = ~F.col("date_str").isin(list(read_result.unreadable))
    for feed_name, feed_df in (
        ("bookings", read_result.bookings),
        ("customers", read_result.customers),
    ):
        with_counts = rows.join(feed_df.groupBy("date_str").count(), "date_str", "left")
        rows = with_counts.withColumn(
            feed_name, F.when(is_readable, F.zeroifnull("count"))
        ).drop("count")
    amounts = facts.groupBy("date_str").agg(
        F.sum("total_amount_sum").cast(MONEY_TOTAL).alias("loaded_amount")
    )
    is_empty = (F.col("outcome") == REFUSED) & F.expr("bookings = 0 OR customers = 0")
    return (
        rows.join(amounts, "date_str", "left")
        .withColumns(
            {
                "delivery": F.lit(delivery_id),
                "outcome": F.when(is_empty, EMPTY).otherwise(F.col("outcome")),
            }
        )
        .select(LOAD_ATTEMPTS_SCHEMA.names)
    )
