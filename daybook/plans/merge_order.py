"""Track the order in which the daily load merged batches into the customer history.

The history depends on merge order. To insert a batch earlier in the order, or to remove one, the job rolls
back to the last unaffected table version and replays the subsequent batches.
"""

from collections.abc import Sequence
from typing import NamedTuple

from daybook.sources.tables import Table

_MERGE_ORDER_KEY = "merge_order"


class MergedBatch(NamedTuple):
    """A loaded batch, its read timestamp in UTC, and the history version it was applied to.

    Batches merged in the same pass have the same ``history_version``.
    """

    batch: str
    read_at: str
    history_version: int


def get_merge_order(history: Table) -> list[MergedBatch]:
    """Return, in order, the batches merged since the history was last modified outside the daily load."""
    metadata = history.notes.get(_MERGE_ORDER_KEY)
    is_current = metadata and metadata["version"] == history.version
    return [MergedBatch(*entry) for entry in metadata["batches"]] if is_current else []


def build_merge_order_metadata(history: Table, order: Sequence[MergedBatch]) -> dict:
    """Build the metadata that records ``order`` as the merge order of the next history version."""
    return {
        _MERGE_ORDER_KEY: {
            "version": history.version + 1,
            "batches": [list(entry) for entry in order],
        }
    }


def find_replay_start(
    history: Table, target_order: Sequence[MergedBatch]
) -> tuple[Table, list[MergedBatch], list[MergedBatch]]:
    """Return the latest snapshot consistent with ``target_order``, its merged batches, and those to replay."""
    current_order, version = get_merge_order(history), history.version
    for index, entry in enumerate(current_order):
        if index >= len(target_order) or target_order[index] != entry:
            version = entry.history_version
            break
    applied = [entry for entry in current_order if entry.history_version < version]
    pending = [
        entry._replace(history_version=version)
        for entry in target_order[len(applied) :]
    ]
    return history.rewound(version), applied, pending
