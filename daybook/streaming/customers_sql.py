"""DuckDB SQL for the expected final state of the streamed customer history."""

from daybook.plans import shared_sql as shared

HISTORY_IN_BATCH_ORDER = shared.build_history_merge_sql(
    shared.FEED_BATCHES, incoming=shared.MERGEABLE_ROWS, reopen=True
)
