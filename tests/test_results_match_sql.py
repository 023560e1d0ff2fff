"""Tests that every job expressible in SQL exactly matches its reference query run in DuckDB."""

import pytest

from daybook.plans import (
    events,
    facts,
    facts_sql,
    history,
    loads,
    quarantine,
    uploads,
)
from daybook.reports import (
    feeds,
)
from daybook.streaming import (
    alerts,
    customers,
)
from tests.support import assert_matches_sql

# These jobs also run on the sample tables, which have realistic volumes and data quality issues.
CORE_JOBS = [
    loads.daily_load_dimension,
    loads.daily_load_alerts,
    uploads.csv_pairs_to_fact,
    events.arrival_trigger,
    facts.fact_upsert,
    feeds.quality_rule_report,
]


def test_enriched_bookings_share_one_ingestion_time(spark, awkward_dir):
    enriched_df = facts.enriched_bookings(spark, awkward_dir)
    assert_matches_sql(
        enriched_df.drop("ingestion_time"), awkward_dir, facts_sql.ENRICHED_BOOKINGS
    )
    (row,) = enriched_df.select("ingestion_time").distinct().collect()
    assert row.ingestion_time is not None
