"""Fact table upserts and customer history merges shared by batch and streaming jobs."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.alerts import ROW_COUNT_ANOMALY, build_alert_events
from daybook.operators.partitioning import rebalance_by_batch
from daybook.operators.scd2 import IS_OPEN, MergeRule, merge_metrics, merge_open_rows
from daybook.operators.upsert import upsert
from daybook.schemas import FACT_KEY
from daybook.sources.tables import StagedWrite, Table
from daybook.sources.warehouse import OPEN, Warehouse


def stage_upsert(
    fact: Table,
    totals: DataFrame,
    batches: Collection[str],
    key: Sequence[str] = FACT_KEY,
) -> StagedWrite:
    """Stage an upsert of ``totals`` into the fact partitions for ``batches``, with an ``action`` column.

    ``batches`` must include every batch in ``totals``. Publish the staged write to replace those partitions.
    """
    upserted = upsert(fact.read(batches), totals, key)
    return fact.draft(rebalance_by_batch(upserted) if len(batches) > 1 else upserted)


def write_upsert(
    fact: Table,
    totals: DataFrame,
    batches: Collection[str],
    key: Sequence[str] = FACT_KEY,
) -> None:
    """Stage and publish an upsert."""
    fact.publish(stage_upsert(fact, totals, batches, key), replace=batches)


def stage_merge(
    history: Table,
    incoming: DataFrame,
    rule: MergeRule,
    step: str = "date_str",
    first_rows: DataFrame | None = None,
) -> StagedWrite:
    """Stage an SCD2 merge into the history's open rows. Publish the staged write to replace those rows.

    A new history has no open rows and can be seeded with ``first_rows``, which may be open or closed.
    """
    if first_rows is None:
        return history.draft(
            merge_open_rows(history.read([OPEN]), incoming, rule, step)
        )
    merged = merge_open_rows(first_rows.filter(IS_OPEN), incoming, rule, step)
    closed = first_rows.filter(f"NOT ({IS_OPEN})")
    return history.draft(merged.unionByName(closed, allowMissingColumns=True))


def write_merge(
    history: Table,
    incoming: DataFrame,
    rule: MergeRule,
    metadata: Mapping | None = None,
) -> None:
    """Stage and publish a merge that applies the batches in ascending order."""
    history.publish(
        stage_merge(history, incoming, rule), replace=[OPEN], notes=metadata
    )


def record_merge_metrics(
    warehouse: Warehouse,
    before: DataFrame,
    customers: DataFrame,
    staged: StagedWrite,
    job_name: str,
    step: str = "date_str",
) -> DataFrame:
    """Store and return the row counts before and after each batch of a staged merge.

    Counts are computed from the staged files. An anomaly emits an alert but doesn't fail the job. Metrics
    are partitioned by the next history version, so a retry overwrites them.
    """
    next_version = staged.table.version + 1
    computed_metrics = merge_metrics(before, customers, staged.read(), step)
    table = warehouse.merge_metrics()
    table.write(
        computed_metrics.withColumn("history_version", F.lit(next_version)),
        replace=[str(next_version)],
    )
    metrics = table.read([str(next_version)]).drop("history_version")
    anomalies = metrics.filter("anomaly").select(
        "date_str",
        F.lit(ROW_COUNT_ANOMALY).alias("detail_type"),
        "row_count_before",
        "row_count_after",
        "expected_max",
    )
    if not anomalies.isEmpty():
        warehouse.alerts().write(build_alert_events(anomalies, job_name))
    return metrics
