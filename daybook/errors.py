"""Exceptions raised by daybook jobs."""


class DaybookError(Exception):
    """Base class for all errors raised by the library itself."""


class BatchRefused(DaybookError):
    """A batch is missing a file, was already loaded or violates a data quality rule."""


class UnreadableFilesError(DaybookError):
    """The files of some batches can't be read. ``reasons`` maps each batch to its failure reason."""

    def __init__(self, reasons: dict[str, str]):
        super().__init__(reasons)
        self.reasons = reasons


class AmbiguousMergeError(DaybookError):
    """Multiple source rows match the same open row in the customer history."""


class LedgerNotUpdatedError(DaybookError):
    """A loaded batch was missing when the ledger was read back."""


class ConcurrentCommitError(DaybookError):
    """Another run modified a table or the ledger after this run had read it."""


class SchemaMismatchError(DaybookError):
    """A column of the target table is missing from the input or has a different type."""
