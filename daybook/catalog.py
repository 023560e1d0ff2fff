"""Registry of the jobs and reports that the CLI can run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.models import cancellations, demand, recommendations, segments
from daybook.plans import (
    events,
    facts,
    history,
    loads,
    quarantine,
    retention,
    rollback,
    uploads,
)
from daybook.reports import (
    anomalies,
    customer_value,
    estimates,
    feeds,
    identity,
    operations,
    reconciliation,
    sales,
    versions,
)
from daybook.streaming import alerts, arrivals, bookings, customers

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loads.daily_load_dimension,
        loads.daily_load_alerts,
        loads.daily_load_clean_rows,
        loads.first_load_bootstrap,
        loads.load_restart_after_stop,
        loads.reprocess_resent_batches,
        loads.ledger_commit,
        loads.load_failure_outbox,
        rollback.batch_rollback,
        retention.customer_retention_purge,
        uploads.csv_pairs_to_fact,
        uploads.csv_pair_refusals,
        uploads.booking_csv_ingest,
        uploads.customer_csv_ingest,
        uploads.csv_damage_report,
        uploads.csv_schema_drift,
        events.arrival_trigger,
        events.alert_routing,
        quarantine.booking_row_quarantine,
        quarantine.customer_row_quarantine,
        facts.enriched_bookings,
        facts.fact_aggregate,
        facts.fact_upsert,
        facts.fact_schema_evolution,
        facts.fact_late_customer_recovery,
        history.scd2_close_only_merge,
        history.scd2_close_and_open_merge,
        history.scd2_null_safe_merge,
        history.scd2_null_safe_rebuild,
        history.scd2_merge_metrics,
        history.scd2_merge_conflicts,
        history.scd2_history_repair,
        operations.batch_status,
        operations.unannounced_files,
        operations.ledger_lost_batches,
        operations.ledger_fact_consistency,
        operations.job_run_reliability,
        feeds.quality_rule_report,
        feeds.duplicate_key_offenders,
        feeds.unnamed_bookings,
        feeds.feed_column_profile,
        feeds.batch_inspection_sample,
        anomalies.batch_volume_anomaly,
        anomalies.amount_distribution_drift,
        anomalies.cross_batch_repeats,
        anomalies.amount_outliers,
        reconciliation.orphan_bookings,
        reconciliation.batch_reconciliation,
        reconciliation.fact_resend_differences,
        reconciliation.late_booking_restatement,
        versions.scd2_interval_audit,
        versions.customer_base_over_time,
        versions.bookings_point_in_time,
        versions.customer_attribute_changes,
        versions.customer_current_view,
        sales.fact_rollup,
        sales.revenue_by_region,
        sales.top_hotels_and_flights,
        sales.monthly_status_mix,
        sales.flight_hotel_attach_rate,
        customer_value.customer_running_totals,
        customer_value.top_customers_by_type,
        customer_value.customer_rfm_scores,
        customer_value.cohort_retention,
        identity.customer_identity_clusters,
        identity.customer_near_duplicates,
        estimates.approx_distinct_customers,
        estimates.approx_cost_quantiles,
        estimates.approx_heavy_hitters,
        arrivals.event_driven_load,
        arrivals.stream_pair_readiness,
        arrivals.stream_csv_landing,
        bookings.stream_fact_upsert,
        bookings.stream_quality_monitor,
        bookings.stream_booking_enrichment,
        bookings.stream_booking_dedup,
        customers.stream_history_late_batches,
        alerts.stream_alert_routing,
        alerts.stream_alert_bursts,
        cancellations.cancellation_model,
        segments.customer_segments,
        recommendations.hotel_recommendations,
        demand.daily_demand_forecast,
    )
}
