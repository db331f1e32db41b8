"""Registry of the jobs available from the command line, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.plans.accounts import (
    findings,
    organizations,
    scorecard,
    snapshot_requests,
    tenants,
)
from fleetgauge.plans.aws import ec2, workspaces
from fleetgauge.plans.azure import audit, counters, metrics, subscriptions
from fleetgauge.plans.compute import (
    cpu,
    inventory,
    memory,
    reservations,
    sizing,
    usage,
    utilization,
)
from fleetgauge.plans.ingest import flat_tables, responses, upserts
from fleetgauge.plans.models import disuse, forecast, owners, shapes
from fleetgauge.plans.quality import landed, monitoring
from fleetgauge.plans.series import feed, peaks, retention, rollups, sketches
from fleetgauge.plans.storage import cleanup, lineage, reports, snapshots, volumes
from fleetgauge.streaming import (
    alerts,
    daily_cpu,
    finalized,
    sessions,
    statistics,
    unattached,
    validation,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        utilization.instance_utilization_report,
        utilization.utilization_rollup,
        inventory.vm_inventory_report,
        inventory.instance_history,
        inventory.instance_type_capacity,
        usage.instance_usage_hours,
        reservations.reserved_capacity_plan,
        cpu.hidden_cpu_saturation,
        cpu.cpu_percentiles,
        cpu.sustained_cpu_episodes,
        cpu.fleet_idle_machines,
        memory.account_coincident_peak,
        memory.memory_by_type_in_force,
        memory.memory_growth_trend,
        sizing.rightsizing_candidates,
        reports.unattached_volumes_report,
        reports.old_snapshots_report,
        reports.undated_snapshots,
        reports.storage_reports_run,
        reports.report_csv_round_trip,
        volumes.storage_waste_rollup,
        volumes.largest_unattached_volumes,
        volumes.volume_idle_since,
        volumes.unattached_volume_changes,
        volumes.stopped_instance_storage,
        volumes.unattached_storage_by_tag,
        cleanup.volume_cleanup_plan,
        snapshots.snapshot_account_counts,
        snapshots.snapshot_growth,
        snapshots.snapshot_retention_plan,
        snapshots.orphaned_snapshots,
        lineage.storage_lineage,
        lineage.abandoned_storage_families,
        audit.azure_extension_audit,
        audit.azure_rollout_from_audit,
        audit.azure_rollout_direct,
        metrics.azure_vm_metrics_report,
        metrics.azure_custom_metrics_report,
        metrics.azure_null_grain_bias,
        metrics.azure_counter_roles,
        subscriptions.azure_chosen_counters_run,
        subscriptions.azure_subscription_run,
        counters.diagnostics_counter_catalog,
        counters.default_counter_gaps,
        ec2.ec2_cpu_report,
        ec2.ec2_cpu_daily_runs,
        ec2.ec2_cpu_datapoints_report,
        ec2.off_hours_candidates,
        workspaces.workspace_usage_report,
        workspaces.workspace_usage_all_periods,
        workspaces.unused_workspaces,
        workspaces.workspace_peak_concurrency,
        organizations.organization_report_run,
        snapshot_requests.snapshot_requests_run,
        snapshot_requests.snapshot_requests_resume,
        findings.waste_findings_register,
        scorecard.account_waste_scorecard,
        scorecard.tag_coverage,
        tenants.double_listed_resources,
        tenants.tenant_sharing_groups,
        landed.skipped_scopes,
        landed.dangling_links,
        landed.provider_attribute_profile,
        monitoring.monitoring_coverage,
        monitoring.metric_catalog_mismatches,
        rollups.counter_rollups,
        rollups.datapoint_period_statistics,
        retention.agent_history_retention,
        peaks.series_extremes,
        peaks.rolling_hour_peak,
        peaks.metric_outliers,
        feed.sample_lateness,
        feed.monitoring_gaps,
        sketches.approx_series_percentiles,
        sketches.approx_active_resources,
        sketches.approx_noisy_resources,
        shapes.workload_shape_clusters,
        forecast.cpu_daily_forecast,
        disuse.workspace_disuse_risk,
        owners.owner_tag_suggestions,
        responses.landed_inventory_load,
        responses.management_responses_load,
        responses.provider_listings_load,
        responses.metric_responses_load,
        flat_tables.monitoring_points_load,
        flat_tables.monitoring_windows_load,
        flat_tables.aws_resources_load,
        flat_tables.resource_tags_load,
        upserts.instance_inventory_upsert,
        upserts.metric_grains_merge,
        statistics.stream_counter_rollups,
        statistics.stream_period_statistics,
        statistics.stream_memory_percent,
        finalized.stream_final_counter_grains,
        validation.stream_sample_ingest,
        daily_cpu.stream_instance_cpu,
        sessions.stream_workspace_sessions,
        unattached.stream_unattached_volumes,
        alerts.stream_cpu_alerts,
        alerts.stream_silent_resources,
    )
}
