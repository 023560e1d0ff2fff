"""Record alerts and failed-run events for batches that fail in the daily load."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from daybook.operators.alerts import build_alert_events, build_failed_run_events
from daybook.schemas import TEXT, build_schema
from daybook.session import run_concurrently
from daybook.sources.datasets import create_dataframe
from daybook.sources.tables import Table
from daybook.sources.warehouse import Warehouse

# Table metadata key: the file version of each rejected batch recorded in that table.
_REJECTED_KEY = "refused"
_FAILURE_SCHEMA = build_schema(date_str=TEXT, detail_type=TEXT, error=TEXT)
# A load writes its two tables concurrently, so both writes may fail and alert at the same time.
_ALERT_LOCK = Lock()


class BatchFailure(NamedTuple):
    """A failed batch with its alert type and error message."""

    date_str: str | None
    detail_type: str | None
    error: str


@dataclass(frozen=True)
class FailureRecorder:
    """Writes a job's failures to the ``alerts`` and ``failed_runs`` tables.

    A *file version* (stamp) is a string that changes whenever a batch's files change. It is committed
    with the rejection, so each version is reported only once, even if a run is interrupted.
    """

    warehouse: Warehouse
    job_name: str

    def refused_stamps(self) -> Mapping[str, str]:
        """Return the most recently rejected file version of each batch."""
        return self.warehouse.failed_runs().notes.get(_REJECTED_KEY, {})

    def refuse(
        self, failures: Sequence[BatchFailure], file_versions: Mapping[str, str]
    ) -> None:
        """Write an alert and a failed-run event per failure, skipping file versions already reported."""
        if not failures:
            return
        alerts = self.warehouse.alerts()
        failed_runs = self.warehouse.failed_runs()
        alert_events = build_alert_events(
            self._frame(_filter_unreported(alerts, failures, file_versions)),
            self.job_name,
        )
        run_events = build_failed_run_events(
            self._frame(_filter_unreported(failed_runs, failures, file_versions)),
            self.job_name,
        )
        staged_writes = run_concurrently(
            self.warehouse.spark,
            lambda: alerts.draft(alert_events),
            lambda: failed_runs.draft(run_events),
        )
        rejected = {
            batch: file_versions[batch]
            for batch, *_ in failures
            if batch in file_versions
        }
        for staged in staged_writes:
            staged.table.publish(
                staged, notes=_build_rejection_metadata(staged.table, rejected)
            )

    def hold_back(self, batch: str, file_version: str) -> None:
        """Mark a batch's current file version as rejected without alerting."""
        table = self.warehouse.failed_runs()
        table.note(_build_rejection_metadata(table, {batch: file_version}))

    @contextmanager
    def alerting(self, detail_type: str, batches: Iterable[str]) -> Iterator[None]:
        """On any exception, write an alert of the given type for each batch and re-raise."""
        try:
            yield
        except Exception as error:
            self.alert(
                [BatchFailure(batch, detail_type, str(error)) for batch in batches]
            )
            raise

    @contextmanager
    def running(self, batches: Iterable[str | None]) -> Iterator[None]:
        """On any exception, write a failed-run event for each batch and re-raise."""
        try:
            yield
        except Exception as error:
            failures = [
                BatchFailure(batch, None, f"{type(error).__name__}: {error}")
                for batch in batches
            ]
            self.warehouse.failed_runs().write(
                build_failed_run_events(self._frame(failures), self.job_name)
            )
            raise

    def alert(self, failures: Sequence[BatchFailure]) -> None:
        """Write an alert for each failure."""
        with _ALERT_LOCK:
            self.warehouse.alerts().write(
                build_alert_events(self._frame(failures), self.job_name)
            )

    def _frame(self, failures: Sequence[BatchFailure]) -> DataFrame:
        return create_dataframe(
            self.warehouse.spark, failures, _FAILURE_SCHEMA
        ).coalesce(1)


def _filter_unreported(
    table: Table, failures: Sequence[BatchFailure], file_versions: Mapping[str, str]
) -> list[BatchFailure]:
    reported = {
        batch
        for batch, _ in file_versions.items()
        & table.notes.get(_REJECTED_KEY, {}).items()
    }
    return [failure for failure in failures if failure.date_str not in reported]


def _build_rejection_metadata(table: Table, file_versions: Mapping[str, str]) -> dict:
    return {_REJECTED_KEY: {**table.notes.get(_REJECTED_KEY, {}), **file_versions}}
