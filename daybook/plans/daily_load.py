"""Daily load: validate a batch, update the fact table and customer history, and record it in the ledger."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.errors import (
    BatchRefused,
    DaybookError,
    LedgerNotUpdatedError,
    UnreadableFilesError,
)
from daybook.functions.object_keys import parse_batch_name
from daybook.operators.alerts import (
    FILE_CHECK_FAILURE,
    LEDGER_FAILURE,
    MERGE_FAILURE,
    UPSERT_FAILURE,
)
from daybook.operators.batches import (
    ALREADY_PROCESSED,
    MISSING_PAIR,
    READY,
    is_paired,
    pair_landed_files,
    pair_version,
)
from daybook.operators.facts import build_fact_rows
from daybook.operators.quality import RULES, QualityValidator, Rule
from daybook.operators.scd2 import CLOSE_ONLY, MergeRule
from daybook.plans.failures import FailureRecorder, BatchFailure
from daybook.plans.merge_order import (
    MergedBatch,
    build_merge_order_metadata,
    get_merge_order,
    find_replay_start,
)
from daybook.plans.table_updates import stage_merge, stage_upsert, record_merge_metrics
from daybook.schemas import CUSTOMERS, FEEDS, HISTORY_SCHEMA, TEXT, build_schema
from daybook.session import run_concurrently
from daybook.sources.datasets import list_batches, create_dataframe
from daybook.sources.landing import BatchSource
from daybook.sources.ledger import Ledger
from daybook.sources.scratch import interim_results
from daybook.sources.tables import StagedWrite, Table
from daybook.sources.warehouse import OPEN, Warehouse, build_pending_history_metadata

log = logging.getLogger(__name__)

_STATUS_SCHEMA = build_schema(date_str=TEXT, status=TEXT)
# History table metadata key: the last load's batches and the ledger version before they were recorded.
_LAST_LOAD_KEY = "last_load"
# Fact table metadata key: the table version before each batch's first upsert, which a restart may repeat.
VERSION_BEFORE_KEY = "version_before"


@dataclass(frozen=True)
class ReadResult:
    """Rows from readable batches, errors for unreadable batches, and the read timestamp."""

    bookings: DataFrame
    customers: DataFrame
    unreadable: Mapping[str, str]
    read_at: str

    def of(self, batches: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the bookings and customers for the given batches."""
        in_batches = F.col("date_str").isin(list(batches))
        return self.bookings.filter(in_batches), self.customers.filter(in_batches)


@dataclass(frozen=True)
class Outcome:
    """Accepted batches in load order, and the first error for each rejected batch."""

    accepted: Sequence[str]
    refused: Mapping[str, str]


@dataclass(frozen=True)
class ValidatedLoad(Outcome):
    """A load outcome with its input rows and the table state they were validated against."""

    reading: ReadResult
    history: Table
    ledger: Ledger


@dataclass(frozen=True)
class DailyLoad:
    """Loads batches from a source into a warehouse with exactly-once semantics.

    A run has three steps: ``admit``, ``write_tables`` and ``record``. Each step processes all batches
    together, so a sixty-day backlog takes the same number of Spark jobs as a single day.

    A run can be interrupted at any point. The fact table is published first, and its upsert is
    idempotent. The history merge is not, so merged batches are saved in the history's metadata and the
    next run starts by adding them to the ledger. ``Warehouse.snapshot`` exposes both updates atomically.
    """

    source: BatchSource
    warehouse: Warehouse
    merge_rule: MergeRule = CLOSE_ONLY
    job_name: str = "daily_load"
    quality_rules: Sequence[Rule] = RULES

    @property
    def failures(self) -> FailureRecorder:
        """The failure recorder for this job."""
        return FailureRecorder(self.warehouse, self.job_name)

    def load_object(
        self, object_key: str, backlog: Mapping[str, bool] | None = None
    ) -> Outcome:
        """Load the batch identified by an object key. Alert and raise if it is rejected.

        ``backlog``, in the format returned by ``landed``, is loaded in the same pass. Its rejections only alert.
        """
        batch = parse_batch_name(object_key)
        candidates = dict(backlog or {})
        if batch not in candidates:
            candidates[batch] = self.landed().get(batch, False)
        outcome = self.load(dict(sorted(candidates.items())))
        if batch in outcome.refused:
            raise BatchRefused(outcome.refused[batch])
        return outcome

    def catch_up(self, retry: bool = False) -> Outcome:
        """Load all landed batches missing from the ledger, skipping rejected ones whose files are unchanged.

        Set ``retry`` to include those too, which is needed after changing the rules or the dialect.
        """
        landed, file_versions = self.landed_with_stamps()
        processed = self.settled_ledger().batches
        rejected = {} if retry else self.failures.refused_stamps()
        pending = [
            batch
            for batch in landed
            if batch not in processed and rejected.get(batch) != file_versions[batch]
        ]
        return self.load({batch: landed[batch] for batch in pending}, file_versions)

    def reprocess(self, batches: Collection[str]) -> Outcome:
        """Remove redelivered batches from the ledger and reload them."""
        self.settled_ledger().remove(batches)
        landed = self.landed()
        return self.load({batch: landed.get(batch, False) for batch in sorted(batches)})

    def landed(self) -> dict[str, bool]:
        """Map each batch in the source, in ascending order, to whether both of its files have landed."""
        return self.landed_with_stamps()[0]

    def landed_with_stamps(self) -> tuple[dict[str, bool], dict[str, str]]:
        """Return the ``landed`` mapping and each batch's file version, based on last-modified times."""
        with self.failures.running([None]):
            pairs_df = pair_landed_files(self.source.listing()).select(
                "date_str", is_paired(), pair_version()
            )
            pairs = sorted(pairs_df.collect())
        return {batch: paired for batch, paired, _ in pairs}, {
            batch: version for batch, _, version in pairs
        }

    def load(
        self, batches: Mapping[str, bool], stamps: Mapping[str, str] | None = None
    ) -> Outcome:
        """Load batches, in the format returned by ``landed``, in order. A rejection doesn't block other batches."""
        if not batches:
            return Outcome([], {})
        with interim_results():
            validated = self.admit(batches, stamps)
            self.commit(validated)
        return Outcome(validated.accepted, validated.refused)

    def read(self, batches: Sequence[str]) -> ReadResult:
        """Read both files of each batch, skipping unreadable batches and collecting their errors."""
        read_at, unreadable = _utc_now_iso(), {}
        while True:
            readable = [batch for batch in batches if batch not in unreadable]
            read_tasks = (
                partial(self.source.records, feed, readable) for feed in FEEDS
            )
            try:
                return ReadResult(
                    *run_concurrently(self.warehouse.spark, *read_tasks),
                    unreadable,
                    read_at,
                )
            except UnreadableFilesError as error:
                unreadable |= error.reasons

    def admit(
        self,
        batches: Mapping[str, bool],
        stamps: Mapping[str, str] | None = None,
        read_result: ReadResult | None = None,
    ) -> ValidatedLoad:
        """Run the file pair, ledger and data quality checks on each batch, and report rejections.

        Each file version in ``stamps`` is reported only once. Pass ``read_result`` to avoid rereading the files.
        """
        with self.failures.running(batches):
            history = self.warehouse.history()
            ledger = self.settled_ledger(history)
            status = dict.fromkeys(batches, READY)
            status.update(
                {
                    batch: ALREADY_PROCESSED
                    for batch in ledger.batches
                    if batch in batches
                }
            )
            status.update(
                {batch: MISSING_PAIR for batch, paired in batches.items() if not paired}
            )
            read_result = read_result or self.read(
                [batch for batch in batches if status[batch] == READY]
            )
            failures = self._check(status, read_result)
        self.failures.refuse(failures, stamps or {})

        rejected = {failure.date_str: failure.error for failure in failures}
        accepted = [batch for batch in batches if batch not in rejected]
        log.info("accepted %s, refused %s", accepted, rejected)
        return ValidatedLoad(accepted, rejected, read_result, history, ledger)

    def commit(
        self, validated: ValidatedLoad, ranks: Mapping[str, tuple] | None = None
    ) -> None:
        """Write the accepted batches to the tables and record them in the ledger."""
        with self.failures.running(validated.accepted):
            self.write_tables(validated, ranks)
            self.record(validated.ledger, validated.accepted)

    def write_tables(
        self, validated: ValidatedLoad, ranks: Mapping[str, tuple] | None = None
    ) -> None:
        """Upsert totals and merge customers for the accepted batches. If either fails, neither is visible.

        Batches in ``ranks`` are applied in rank order, even if some were already merged.
        """
        batches = validated.accepted
        history = validated.history
        fact = self.warehouse.fact()
        new_entries = [
            MergedBatch(batch, validated.reading.read_at, history.version)
            for batch in batches
        ]
        merge_order = _reorder_by_rank(
            [*get_merge_order(history), *new_entries], ranks or {}
        )
        if merge_order == get_merge_order(history):
            return
        bookings, customers = validated.reading.of(batches)

        def stage_facts() -> StagedWrite:
            with self.failures.alerting(UPSERT_FAILURE, batches):
                return stage_upsert(fact, build_fact_rows(bookings, customers), batches)

        staged_fact, (staged_history, metadata) = run_concurrently(
            self.warehouse.spark,
            stage_facts,
            lambda: self.draft_history(history, merge_order, customers),
        )
        versions_before = dict.fromkeys(batches, fact.version) | fact.notes.get(
            VERSION_BEFORE_KEY, {}
        )
        fact.publish(
            staged_fact,
            replace=batches,
            notes={VERSION_BEFORE_KEY: versions_before}
            | build_pending_history_metadata(fact, history),
        )
        metadata[_LAST_LOAD_KEY] = {
            "batches": list(batches),
            "ledger_version": validated.ledger.version,
        }
        staged_history.table.publish(staged_history, replace=[OPEN], notes=metadata)

    def record(self, ledger: Ledger, batches: Sequence[str]) -> None:
        """Append batches to the ledger and verify the write. Alert and raise if any are missing."""
        try:
            ledger.record(batches)
        except LedgerNotUpdatedError as error:
            message = "Failed to update checkpoint"
            self.failures.alert(
                [BatchFailure(batch, LEDGER_FAILURE, message) for batch in error.args]
            )
            raise

    def settled_ledger(self, history: Table | None = None) -> Ledger:
        """Return the ledger after adding any batches that an interrupted run wrote but didn't record."""
        last_load = (history or self.warehouse.history()).notes.get(_LAST_LOAD_KEY)
        ledger = self.warehouse.ledger()
        if last_load:
            recorded = ledger.listed_after(last_load["ledger_version"])
            self.record(
                ledger,
                [batch for batch in last_load["batches"] if batch not in recorded],
            )
        return ledger

    def draft_history(
        self,
        history: Table,
        merge_order: Sequence[MergedBatch],
        new_customers: DataFrame,
    ) -> tuple[StagedWrite, dict]:
        """Return the staged write and metadata that apply ``merge_order`` by replacing the history's open rows.

        Batches that need replaying are reread from the source; the rest come from ``new_customers``.
        """
        base_history, applied, pending = find_replay_start(history, merge_order)
        batches = [entry.batch for entry in pending]
        to_replay = [
            entry
            for entry in get_merge_order(history)[len(applied) :]
            if entry in merge_order
        ]
        with self.failures.alerting(MERGE_FAILURE, batches):
            customers = (
                new_customers.unionByName(self._read_again(to_replay))
                if to_replay
                else new_customers
            )
            return self._draft_merge(
                base_history, customers, batches
            ), build_merge_order_metadata(history, [*applied, *pending])

    def _check(
        self, status: Mapping[str, str], read_result: ReadResult
    ) -> list[BatchFailure]:
        status_df = create_dataframe(
            self.warehouse.spark, status.items(), _STATUS_SCHEMA
        )
        results = QualityValidator(self.quality_rules).verdicts(
            status_df, read_result.bookings, read_result.customers
        )
        failures = {
            result.date_str: BatchFailure(*result)
            for result in results.collect()
            if result.error
        }
        for batch, reason in read_result.unreadable.items():
            if status.get(batch) == READY:
                failures[batch] = BatchFailure(batch, FILE_CHECK_FAILURE, reason)
        return sorted(failures.values())

    def _read_again(self, merged: Sequence[MergedBatch]) -> DataFrame:
        """Reread customers for previously merged batches. Raise if a file was replaced or is missing."""
        batches = [entry.batch for entry in merged]
        files = pair_landed_files(self.source.listing()).filter(
            F.col("date_str").isin(batches)
        )
        modified_at = dict(
            files.dropna(subset="customers_at")
            .select("date_str", "customers_at")
            .collect()
        )
        for batch, read_at, _ in merged:
            is_replaced = (
                batch in modified_at
                and read_at < modified_at[batch].isoformat() <= _utc_now_iso()
            )
            if is_replaced or batches.count(batch) > 1:
                raise DaybookError(
                    f"{batch} can't be merged again: its customer file was replaced"
                )
        customers = self.source.records(CUSTOMERS, batches)
        if missing := set(batches) - set(list_batches(customers)):
            raise DaybookError(
                f"{min(missing)} can't be merged again: its customer file is gone"
            )
        return customers

    def _draft_merge(
        self, history: Table, customers: DataFrame, batches: Sequence[str]
    ) -> StagedWrite:
        """Stage the merge and record its metrics. A history with no files is seeded with the first batch as is."""
        rows_before, seed_rows = history.read(), None
        if history.is_blank and batches:
            is_first = F.col("date_str") == batches[0]
            rows_before = seed_rows = customers.filter(is_first).select(
                HISTORY_SCHEMA.names
            )
            customers = customers.filter(~is_first)
        incoming = customers.withColumn(
            "turn", F.array_position(F.lit(list(batches)), F.col("date_str"))
        )
        staged = stage_merge(
            history, incoming, self.merge_rule, step="turn", first_rows=seed_rows
        )
        record_merge_metrics(
            self.warehouse, rows_before, incoming, staged, self.job_name, step="turn"
        )
        return staged


def _reorder_by_rank(
    merge_order: Sequence[MergedBatch], ranks: Mapping[str, tuple]
) -> list[MergedBatch]:
    """Sort the ranked batches by rank, leaving unranked batches in their original positions."""
    ranked = sorted(
        (entry for entry in merge_order if entry.batch in ranks),
        key=lambda entry: ranks[entry.batch],
    )
    return [ranked.pop(0) if entry.batch in ranks else entry for entry in merge_order]


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
