"""Warehouse tables maintained by the daily load, with their schemas and partitioning."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from daybook.operators.alerts import ALERTS_SCHEMA
from daybook.operators.batches import get_latest_ledger_entries
from daybook.operators.scd2 import IS_OPEN
from daybook.schemas import FACT_SCHEMA, HISTORY_SCHEMA
from daybook.sources.datasets import read_table, table_path
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import new_scratch_path
from daybook.sources.tables import AppendOnlyTable, Table

# Customer history partitions. A merge rewrites the open partition and appends to the closed one.
OPEN, CLOSED = "open", "closed"

FACT_TABLE = "booking_fact"
HISTORY_TABLE = "customer_history"

# Fact table metadata key holding the fact version before the last load and the history version after it.
_PENDING_HISTORY_KEY = "awaits_history"


class Snapshot(NamedTuple):
    """Fact table and customer history as of the same load."""

    fact: Table
    history: Table


def build_pending_history_metadata(fact: Table, history: Table) -> dict:
    """Build metadata that hides the next fact version from snapshots until the history also commits."""
    return {
        _PENDING_HISTORY_KEY: {
            "fact_before": fact.version,
            "history_version": history.version + 1,
        }
    }


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables. Each accessor call reopens its table at the latest committed version."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> "Warehouse":
        """Open the warehouse at ``path``, or a new one in shared scratch storage if no path is given."""
        return cls(spark, path or new_scratch_path(spark, "warehouse"))

    def table(self, name: str, **table_options) -> Table:
        """Open a table by name, passing ``table_options`` through to ``Table``."""
        return Table(self.spark, f"{self.path}/{name}", **table_options)

    def journal(
        self, name: str, partition_by: str = "date_str", **table_options
    ) -> AppendOnlyTable:
        """Open an append-only table for streaming writes."""
        return AppendOnlyTable(
            self.spark,
            f"{self.path}/{name}",
            partition_by=partition_by,
            **table_options,
        )

    def fact(self) -> Table:
        """Open the table of totals per booking type, customer and batch. A load rewrites only its own batches."""
        return self.table(FACT_TABLE, schema=FACT_SCHEMA, partition_by="date_str")

    def history(self) -> Table:
        """Open the SCD Type 2 customer dimension. A merge neither shuffles nor rewrites closed versions."""
        partition_expr = f"IF({IS_OPEN}, '{OPEN}', '{CLOSED}')"
        return self.table(
            HISTORY_TABLE, schema=HISTORY_SCHEMA, partition_by=partition_expr
        )

    def snapshot(self) -> Snapshot:
        """Return a consistent snapshot of both tables, excluding in-progress or interrupted loads.

        A load commits the fact table first, so its totals stay hidden until the history is committed too.
        """
        history, fact = self.history(), self.fact()
        while (pending := fact.notes.get(_PENDING_HISTORY_KEY)) and pending[
            "history_version"
        ] > history.version:
            fact = fact.as_of(pending["fact_before"])
        return Snapshot(fact, history)

    def merge_metrics(self) -> Table:
        """Open the table of history row counts before and after each batch's merge."""
        return self.table(
            "merge_metrics", partition_by="CAST(history_version AS STRING)"
        )

    def alerts(self) -> Table:
        """Open the table of all alerts raised by jobs."""
        return self.table("alerts", schema=ALERTS_SCHEMA)

    def failed_runs(self) -> Table:
        """Open the table of failure events, one per batch that failed to load."""
        return self.table("failed_runs", schema=ALERTS_SCHEMA)

    def ledger(self) -> Ledger:
        """Open the ledger of processed batches."""
        return Ledger(self.spark, f"{self.path}/ledger")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.path}/streams/{stream_name}"

    def adopt_tables(self, data_dir: str) -> "Warehouse":
        """Initialize the fact and history tables from a data directory without modifying its files."""
        self.fact().adopt(table_path(data_dir, "stored_fact"))
        self.history().adopt(table_path(data_dir, "stored_customers"))
        return self

    def adopt_ledger(self, data_dir: str) -> "Warehouse":
        """Seed the ledger from the latest ledger version in a data directory."""
        entries_df = get_latest_ledger_entries(
            read_table(self.spark, data_dir, "ledger_versions")
        )
        self.ledger().start_from([entry.date_str for entry in entries_df.collect()])
        return self
