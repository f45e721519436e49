"""Registry of all jobs, indexed by subject and by name."""

from landfall.models import job_match, table_activity, triage
from landfall.plans.captures import ingest, inventories, quality
from landfall.plans.catalog import age, compare, last_used, snapshot, views
from landfall.plans.catalog.recreate import catalog_recreate_plan
from landfall.plans.checks import burndown, fleet, validate
from landfall.plans.drift import fields, ids, names, records, resync
from landfall.plans.files import copying, homes, signoff, sizes, trees
from landfall.plans.history import activity, commits, cutover, estimates
from landfall.plans.incremental import history, inventory
from landfall.plans.pools import configs, recreate
from landfall.plans.topology import assessment, retirement, workspaces
from landfall.plans.workloads import (
    dependencies,
    links,
    memberships,
    remediation,
    schedules,
)
from landfall.streaming import crawl, pools, writes

JOBS_BY_SUBJECT = {
    "Migration checks": (
        fleet.migration_report,
        fleet.migration_strict_run,
        fleet.check_verdicts,
        fleet.completeness_rollup,
        fleet.export_differences,
        validate.validate_secret_scopes,
        validate.validate_instance_pools,
        validate.validate_clusters,
        validate.validate_jobs,
        validate.validate_groups,
        validate.validate_users,
        validate.validate_init_scripts,
        validate.validate_home_files,
        burndown.remediation_burndown,
    ),
    "Captures": (
        ingest.ingest_listing_files,
        inventories.listed_elements,
        inventories.normalize_secret_scopes,
        inventories.normalize_instance_pools,
        inventories.normalize_clusters,
        inventories.normalize_jobs,
        inventories.normalize_groups,
        inventories.normalize_users,
        inventories.normalize_objects,
        inventories.union_inventories,
        inventories.inventory_fingerprints,
        quality.empty_listings,
        quality.rejected_records,
        quality.element_field_profile,
        quality.capture_gaps,
    ),
    "Instance pools": (
        configs.pool_configs,
        configs.export_pool_configs,
        recreate.pool_recreate_plan,
        recreate.pool_recreate_resume,
        recreate.pool_sync_plan,
        recreate.pool_creation_outcomes,
    ),
    "Drift": (
        records.side_inventories,
        records.missing_records,
        records.missing_names,
        records.two_way_difference,
        records.duplicate_resources,
        fields.field_level_drift,
        fields.top_drift_patterns,
        fields.job_task_difference,
        names.near_miss_names,
        names.renamed_job_candidates,
        ids.resource_id_map,
        resync.resync_plan,
    ),
    "File trees": (
        homes.home_directories,
        homes.home_files,
        homes.missing_homes,
        homes.moved_files,
        trees.directory_children,
        trees.list_files,
        trees.deep_tree_difference,
        trees.directory_subtree_totals,
        trees.approx_missing_objects,
        copying.file_copy_batches,
        sizes.resized_files,
        signoff.folder_signoff,
    ),
    "Workloads": (
        links.orphaned_resources,
        links.broken_references,
        links.init_script_impact,
        schedules.double_scheduled_jobs,
        schedules.missed_job_runs,
        dependencies.job_recreate_order,
        dependencies.job_migration_units,
        memberships.lost_group_memberships,
        remediation.remediation_requests,
    ),
    "Fleet topology": (
        workspaces.migration_lineage,
        workspaces.validate_final_destinations,
        workspaces.mistyped_workspaces,
        workspaces.consolidation_conflicts,
        workspaces.approx_similar_workspaces,
        assessment.workspace_assessment,
        retirement.source_retirement_gate,
    ),
    "Catalog": (
        snapshot.catalog_snapshot,
        snapshot.list_tables,
        snapshot.table_formats,
        snapshot.trial_tables,
        snapshot.list_databases,
        snapshot.overlapping_locations,
        last_used.table_last_used,
        last_used.table_last_used_first_databases,
        last_used.table_last_used_from_logs,
        last_used.skipped_tables,
        last_used.dated_tables,
        age.stale_tables,
        age.table_age_rollup,
        compare.validate_catalog_tables,
        compare.table_schema_drift,
        compare.lagging_table_copies,
        views.view_last_used,
        catalog_recreate_plan,
    ),
    "Commit history": (
        commits.scan_commit_logs,
        commits.delta_table_history,
        commits.last_commit,
        commits.history_anomalies,
        activity.daily_active_tables,
        activity.quietest_cutover_window,
        cutover.table_version_at_cutover,
        cutover.tables_losing_writers,
        estimates.approx_active_tables,
        estimates.approx_commit_gap_quantiles,
        estimates.approx_busiest_tables,
    ),
    "Stored tables": (
        inventory.job_inventory_upsert,
        inventory.cluster_config_history,
        history.last_used_incremental,
        history.merge_history_sources,
    ),
    "Streams": (
        crawl.stream_listing_ingest,
        crawl.stream_capture_health,
        crawl.stream_missing_jobs,
        writes.stream_last_commit,
        writes.stream_write_sessions,
        writes.stream_writes_after_cutover,
        pools.stream_pool_confirmations,
    ),
    "Models": (
        job_match.job_match_model,
        table_activity.table_dormancy_model,
        table_activity.commit_volume_forecast,
        table_activity.table_activity_segments,
        triage.difference_triage,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
