"""Run Structured Streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.sources.scratch import interim_results
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark replays the last one with the same batch id.

    Each target table commits the batch's ``receipt`` together with the rows, so a replay can be
    distinguished from a new batch on a per-table basis.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """The table metadata that marks this batch as committed."""
        return {self.stream_id: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.notes.get(self.stream_id, -1) >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table, unless this batch has already been committed to it."""
        if not self.is_in(table):
            table.write(df, notes=self.receipt)


@dataclass(frozen=True)
class StagedMicroBatch(MicroBatch):
    """A micro-batch whose rows are staged but not yet committed to the given ``partitions`` of a journal."""

    journal: Table
    partitions: list[str]

    def earlier(self) -> DataFrame:
        """Return the rows that previous batches committed to the same partitions."""
        return self.journal.read(self.partitions)

    def so_far(self) -> DataFrame:
        """Return all rows in these partitions, including this batch."""
        return self.rows.unionByName(self.earlier())


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], None],
    output_mode: str = "append",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on data received since the last run with this checkpoint.

    The query stops once it has caught up, unless ``trigger_interval`` is set, for example to '1 minute'.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with interim_results():
            process_batch(MicroBatch(batch_df, stream_id or checkpoint, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.start(checkpointLocation=checkpoint)


@contextmanager
def state_stores(spark: SparkSession, count: int | None = None) -> Iterator[None]:
    """Use ``count`` state stores for streams first started in this block, by default at most one per core.

    A stream has one state store per shuffle partition, fixed on its first run, and checkpoints all of
    them on every micro-batch. For small state, this overhead can exceed the processing time.
    """
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    count = count or min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    if count == shuffle_partitions:
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, shuffle_partitions)


def run_until_caught_up(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[MicroBatch], None]
) -> None:
    """Start a stream and block until all available data has been processed."""
    start(stream, checkpoint, process_batch).awaitTermination()


def run_with_state_table(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[StagedMicroBatch], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    partition_by: str = "date_str",
    scattered: bool = False,
) -> None:
    """Run a stream until caught up, applying ``transform`` to each batch and storing it in a journal table.

    A batch is committed to the journal only after ``process_batch`` completes, so after a restart
    ``process_batch`` may see the same batch and the same previous rows again. Set ``scattered`` when a
    batch's rows span most partitions, to write separate files for each partition.
    """
    open_table = warehouse.table if scattered else warehouse.journal
    journal = open_table(
        f"{name}_journal", partition_by=partition_by, schema=transform(stream).schema
    )

    def process_and_commit(batch: MicroBatch) -> None:
        if batch.is_in(journal):
            return
        staged = journal.draft(transform(batch.rows))
        if staged.folders:
            process_batch(
                StagedMicroBatch(
                    staged.read(),
                    batch.stream_id,
                    batch.number,
                    journal,
                    sorted(staged.folders),
                )
            )
        journal.publish(staged, notes=batch.receipt)

    run_until_caught_up(stream, warehouse.checkpoint(name), process_and_commit)
