"""Entry points that run the daily load on the tables in a data directory."""

from contextlib import suppress
from dataclasses import replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import BatchRefused, DaybookError
from daybook.operators.scd2 import MergeRule
from daybook.plans.daily_load import DailyLoad
from daybook.plans.events import enqueue_warehouse_events
from daybook.plans.merge_order import get_merge_order
from daybook.plans.quarantine import QuarantiningSource
from daybook.schemas import CUSTOMERS
from daybook.sources.datasets import list_batches, read_feeds
from daybook.sources.landing import FeedTableSource, LandingFolder
from daybook.sources.warehouse import Warehouse


def build_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DailyLoad:
    """Build a daily load that reads the feeds in ``data_dir`` and starts from its existing tables and ledger."""
    warehouse = (
        Warehouse.at(spark, output_dir).adopt_tables(data_dir).adopt_ledger(data_dir)
    )
    return DailyLoad(FeedTableSource(spark, data_dir), warehouse)


def load_from_files(
    landing: LandingFolder, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files on top of the tables and ledger in ``data_dir``, and return the fact table.

    This is the cutover run: the latest batch's object key starts the load, as the trigger will for later
    batches, and the backlog is loaded in the same pass. Rejections are reported only through alerts.
    """
    job = replace(
        build_incremental_load(landing.spark, data_dir, output_dir), source=landing
    )
    if landed := job.landed():
        with suppress(BatchRefused):
            job.load_object(CUSTOMERS.key(max(landed)), backlog=landed)
    return job.warehouse.fact().read()


def daily_load_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily load on all landed batches and return the resulting customer history."""
    job = build_incremental_load(spark, data_dir, output_dir)
    job.load(*job.landed_with_stamps())
    return job.warehouse.history().read()


def daily_load_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all landed batches with the daily load's checks and return the alerts table.

    Each rejected batch gets one alert, for its first failed check. ``DailyLoad.load_object``, the
    single-batch entry point, writes the same alert and then raises.
    """
    job = build_incremental_load(spark, data_dir, output_dir)
    job.admit(*job.landed_with_stamps())
    return job.warehouse.alerts().read().drop("event_id", "event_time")


def daily_load_clean_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the backlog, quarantining invalid rows instead of rejecting their batch; return the fact table."""
    job = build_incremental_load(spark, data_dir, output_dir)
    replace(job, source=QuarantiningSource(job.source, job.warehouse)).catch_up()
    return job.warehouse.fact().read()


def first_load_bootstrap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap the fact table, history and ledger from the feeds alone, and return the history."""
    bookings, customers = read_feeds(spark, data_dir)
    batches = list_batches(
        bookings.select("date_str").union(customers.select("date_str"))
    )
    job = DailyLoad(FeedTableSource(spark, data_dir), Warehouse.at(spark, output_dir))
    job.load(dict.fromkeys(batches, True))
    return job.warehouse.history().read()


def load_restart_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery from a worst-case interruption and return the resulting history.

    The first run writes the tables for the older half of the backlog and stops before updating the
    ledger. The second recovers from the warehouse path alone and completes the load. The third must
    be a no-op.
    """
    interrupted_job = build_incremental_load(spark, data_dir, output_dir)
    landed, stamps = interrupted_job.landed_with_stamps()
    older_half = dict(islice(landed.items(), (len(landed) + 1) // 2))
    interrupted_job.write_tables(interrupted_job.admit(older_half, stamps))

    warehouse = Warehouse(spark, interrupted_job.warehouse.path)
    restarted_job = DailyLoad(FeedTableSource(spark, data_dir), warehouse)
    restarted_job.catch_up()
    if restarted_job.catch_up().accepted:
        raise DaybookError("a run after the restart loaded a batch again")
    return warehouse.history().read()


def reprocess_resent_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reprocess batches that are already in the ledger but whose files have landed again.

    Returns the fact table. New totals are upserted by key; existing rows that the new files no longer
    produce are retained. A batch that now fails validation is left out of the ledger.
    """
    job = build_incremental_load(spark, data_dir, output_dir)
    reloaded_batches = {
        entry.batch for entry in get_merge_order(job.warehouse.history())
    }
    candidates = set(job.warehouse.ledger().batches) - reloaded_batches
    job.reprocess(
        [
            batch
            for batch, is_paired in job.landed().items()
            if is_paired and batch in candidates
        ]
    )
    return job.warehouse.fact().read()


def ledger_commit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the batches that pass validation to the ledger and return its stored entries.

    This runs the daily load without its table writes. ``added`` flags the new entries.
    """
    job = build_incremental_load(spark, data_dir, output_dir)
    validation = job.admit(job.landed())
    previous_entry_count = len(validation.ledger.batches)
    job.record(validation.ledger, validation.accepted)
    return validation.ledger.read().withColumn(
        "added", F.col("entry_no") > previous_entry_count
    )


class _InjectedFailure(DaybookError):
    pass


class _FailingMergeRule(MergeRule):
    def closes(self, version: Column, update: Column) -> Column:
        raise _InjectedFailure(
            "the merge was made to fail, to rehearse its notifications"
        )


def _load_with_last_batch_failure(job: DailyLoad) -> None:
    landed, stamps = job.landed_with_stamps()
    loaded = {entry.batch for entry in get_merge_order(job.warehouse.history())}
    validation = job.admit(
        {
            batch: is_paired
            for batch, is_paired in landed.items()
            if batch not in loaded
        },
        stamps,
    )
    job.commit(replace(validation, accepted=validation.accepted[:-1]))
    last_validation = replace(
        validation, accepted=validation.accepted[-1:], history=job.warehouse.history()
    )
    with suppress(_InjectedFailure):
        replace(job, merge_rule=_FailingMergeRule()).commit(last_validation)


def load_failure_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a load failure to exercise subscriber notifications, and return the outbox.

    Loads the backlog with a failure injected into the merge of the last valid batch. That batch and each
    rejected batch produce two notifications: an alert and a job state change. Calling this again only
    repeats the event routing.
    """
    job = build_incremental_load(spark, data_dir, output_dir)
    simulation_marker = job.warehouse.table("failure_rehearsal")
    if not simulation_marker.exists:
        _load_with_last_batch_failure(job)
        simulation_marker.note({"done": True})
    outbox = enqueue_warehouse_events(job.warehouse).read()
    return outbox.select(
        "event_id", "event_time", "rule", "detail_type", "job_name", "date_str", "error"
    )
