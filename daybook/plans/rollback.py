"""Roll back a batch that was loaded in error, preserving the batches loaded after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.errors import DaybookError
from daybook.plans.daily_load import VERSION_BEFORE_KEY, DailyLoad
from daybook.plans.loads import build_incremental_load
from daybook.plans.merge_order import get_merge_order
from daybook.plans.watching import mark_attempted
from daybook.schemas import CUSTOMERS
from daybook.sources.datasets import create_dataframe
from daybook.sources.scratch import interim_results
from daybook.sources.warehouse import OPEN, build_pending_history_metadata

# History metadata key for the last rolled-back batch and the table version that removed it.
_ROLLED_BACK_KEY = "withdrawn"


def roll_back_batch(job: DailyLoad, batch: str) -> None:
    """Revert a batch's changes to the fact table, history and ledger. No-op if the batch isn't loaded.

    The batch's fact partition is restored to its previous contents. The history is rolled back to before
    the batch and later batches are replayed with the job's merge rule, so the earlier table versions and
    the customer files must still exist. The ledger is updated last, so an interrupted call is safe to retry.
    The batch is then skipped until its files change or it is loaded explicitly by name.
    """
    history = job.warehouse.history()
    ledger = job.settled_ledger(history)
    merge_order = get_merge_order(history)
    if batch not in ledger.batches:
        return
    target_order = [entry for entry in merge_order if entry.batch != batch]
    if target_order != merge_order:
        fact = job.warehouse.fact()
        empty_customers = create_dataframe(job.warehouse.spark, [], CUSTOMERS.schema)
        with interim_results():
            staged, metadata = job.draft_history(history, target_order, empty_customers)
        previous_df = fact.rewound(fact.notes[VERSION_BEFORE_KEY][batch]).read([batch])
        fact.write(
            previous_df,
            replace=[batch],
            notes=build_pending_history_metadata(fact, history),
        )
        staged.table.publish(
            staged,
            replace=[OPEN],
            notes=metadata | {_ROLLED_BACK_KEY: [batch, history.version + 1]},
        )
    elif history.notes.get(_ROLLED_BACK_KEY) != [batch, history.version]:
        raise DaybookError(
            f"{batch} was loaded before the history was adopted, purged or changed by another job"
        )
    stamp = job.landed_with_stamps()[1].get(batch, "")
    job.failures.hold_back(batch, stamp)
    mark_attempted(job.warehouse, batch, stamp)
    ledger.remove([batch])


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the differing rows, preserving duplicates, with ``change`` set to 'removed' or 'added'."""
    signed_df = before.withColumn("gain", F.lit(-1)).unionByName(
        after.withColumn("gain", F.lit(1))
    )
    return (
        signed_df.groupBy(before.columns)
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
        .withColumn("copy", F.expr("explode(sequence(1, abs(gain)))"))
        .selectExpr(*before.columns, "IF(gain < 0, 'removed', 'added') AS change")
    )


def batch_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the backlog, roll back its first batch, and return the history rows changed by the rollback."""
    job = build_incremental_load(spark, data_dir, output_dir)
    loaded_batches = job.catch_up().accepted
    before = job.warehouse.history().read()
    if loaded_batches:
        roll_back_batch(job, loaded_batches[0])
    return diff_rows(before, job.warehouse.history().read())
