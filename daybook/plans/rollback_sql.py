"""DuckDB reference query for the history changes caused by rolling back the first loaded batch."""

from daybook.plans import shared_sql as shared

ROLLBACK_CHANGES = f"""
WITH with_all AS MATERIALIZED ({shared.build_history_merge_sql(shared.ACCEPTED_BATCHES)}),
without_first AS MATERIALIZED (
    {shared.build_history_merge_sql(f"SELECT * FROM ({shared.ACCEPTED_BATCHES}) ORDER BY date_str OFFSET 1")})
SELECT *, 'removed' AS change FROM (FROM with_all EXCEPT ALL FROM without_first)
UNION ALL
SELECT *, 'added' FROM (FROM without_first EXCEPT ALL FROM with_all)
"""
