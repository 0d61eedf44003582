"""Check every exact result against an independent DuckDB SQL reference query."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from partlife.jobs import (
    convert,
    convert_sql,
    cycle,
    datasets,
    drills,
    exports,
    exports_sql,
    ingest,
    ingest_sql,
    lookups,
    relations,
    relations_sql,
    repair,
    restore,
    stored_sql,
    sync,
    sync_sql,
    upkeep,
)
from partlife.reports import (
    backups,
    backups_sql,
    consistency,
    consistency_sql,
    explore,
    explore_sql,
    hierarchy,
    hierarchy_sql,
    inputs,
    inputs_sql,
    lifetimes,
    lifetimes_sql,
    maintenance,
    maintenance_sql,
    syncs,
    syncs_sql,
    timelines,
    timelines_sql,
    usage,
    usage_sql,
)
from partlife.streaming import fetches, runs, stock, tables_sql
from tests.comparing import assert_matches_sql

CASES = {
    convert.convert_snapshot: convert_sql.CONVERSION_REPORT_SQL,
    lookups.lookup_by_key: stored_sql.LOOKUP_VALUES_SQL,
    datasets.reopen_stored_relations: stored_sql.DECLARED_RELATIONS_SQL,
    repair.repair_download_folders: stored_sql.FOLDER_REPAIRS_SQL,
    drills.convert_after_stop: convert_sql.ROWS_SEEN_AROUND_A_STOP_SQL,
    restore.restore_from_backups: convert_sql.RESTORED_COMPONENTS_SQL,
    relations.normalize_bikes: relations_sql.BIKES_SQL,
    relations.normalize_bike_usage: relations_sql.BIKE_USAGE_SQL,
    relations.normalize_bike_profiles: relations_sql.BIKE_PROFILES_SQL,
    relations.normalize_components: relations_sql.COMPONENTS_SQL,
    relations.normalize_component_usage: relations_sql.COMPONENT_USAGE_SQL,
    relations.normalize_installations: relations_sql.INSTALLATIONS_SQL,
    relations.resolve_component_bike: relations_sql.COMPONENT_BIKES_SQL,
    relations.component_summary: relations_sql.COMPONENT_SUMMARY_SQL,
    relations.component_lifetime_analysis: relations_sql.LIFETIME_ANALYSIS_SQL,
    sync.pair_detail_responses: sync_sql.PAIRED_RESPONSES_SQL,
    sync.sync_details: sync_sql.REFRESHED_STORE_SQL,
    drills.sync_after_stop: sync_sql.REFRESHED_STORE_TOTALS_SQL,
    cycle.sync_then_convert: sync_sql.REFRESHED_COMPONENTS_SQL,
    upkeep.merge_installations: sync_sql.INSTALLATION_CHANGES_SQL,
    upkeep.lifetime_table_upsert: sync_sql.LIFETIME_CHANGES_SQL,
    upkeep.compact_detail_store: sync_sql.COMPACTION_VERDICTS_SQL,
    ingest.read_component_backups: ingest_sql.COMPONENT_BACKUP_ROWS_SQL,
    ingest.read_bike_backups: ingest_sql.BIKE_BACKUP_ROWS_SQL,
    ingest.read_history_responses: ingest_sql.HISTORY_RESPONSE_ROWS_SQL,
    exports.backup_lists_json: exports_sql.BACKED_UP_LISTS_SQL,
    exports.export_components: exports_sql.EXPORTED_COMPONENTS_SQL,
    exports.detail_folder_load: exports_sql.LOADED_HISTORIES_SQL,
    exports.clustered_component_tables: exports_sql.ROWS_PER_COMPONENT_SQL,
    inputs.load_report: inputs_sql.LOAD_REPORT_SQL,
    inputs.payload_key_census: inputs_sql.PAYLOAD_KEY_CENSUS_SQL,
    inputs.backup_schema_drift: inputs_sql.SCHEMA_DRIFT_SQL,
    inputs.required_field_violations: inputs_sql.REQUIRED_FIELD_VIOLATIONS_SQL,
    inputs.primary_key_violations: inputs_sql.PRIMARY_KEY_VIOLATIONS_SQL,
    inputs.account_load_verdict: inputs_sql.ACCOUNT_LOAD_VERDICT_SQL,
    inputs.foreign_key_orphans: inputs_sql.FOREIGN_KEY_ORPHANS_SQL,
    syncs.snapshot_completeness: syncs_sql.SNAPSHOT_COMPLETENESS_SQL,
    syncs.refresh_plan: syncs_sql.REFRESH_PLAN_SQL,
    syncs.refresh_report: syncs_sql.REFRESH_REPORT_SQL,
    syncs.outdated_retired_details: syncs_sql.OUTDATED_RETIRED_DETAILS_SQL,
    syncs.account_sync_freshness: syncs_sql.SYNC_FRESHNESS_SQL,
    consistency.status_conflicts: consistency_sql.STATUS_CONFLICTS_SQL,
    consistency.embedded_listing_mismatches: consistency_sql.EMBEDDED_MISMATCHES_SQL,
    consistency.first_install_audit: consistency_sql.FIRST_INSTALL_AUDIT_SQL,
    consistency.overlapping_installations: consistency_sql.OVERLAPPING_INSTALLATIONS_SQL,
    hierarchy.hierarchy_cycles: hierarchy_sql.HIERARCHY_CYCLES_SQL,
    hierarchy.current_bike_of_component: hierarchy_sql.CURRENT_BIKES_SQL,
    hierarchy.assembly_rollup: hierarchy_sql.ASSEMBLY_ROLLUP_SQL,
    hierarchy.bike_builds_as_of: hierarchy_sql.BIKE_BUILDS_SQL,
    hierarchy.component_bike_periods: hierarchy_sql.BIKE_PERIODS_SQL,
    hierarchy.bike_attribution_audit: hierarchy_sql.BIKE_ATTRIBUTION_AUDIT_SQL,
    hierarchy.component_sharing_groups: hierarchy_sql.SHARING_GROUPS_SQL,
    explore.sql_over_relations: explore_sql.PARTS_OLDER_THAN_THEIR_BIKE_SQL,
    explore.lifetime_by_bike_id: explore_sql.LIFETIME_BY_BIKE_ID_SQL,
    explore.lifetime_facets: explore_sql.LIFETIME_FACETS_SQL,
    explore.browse_summary: explore_sql.SUMMARY_PAGES_SQL,
    usage.net_usage: usage_sql.NET_USAGE_SQL,
    usage.usage_cube: usage_sql.USAGE_CUBE_SQL,
    usage.ride_tag_usage: usage_sql.RIDE_TAG_USAGE_SQL,
    usage.account_overview: usage_sql.ACCOUNT_OVERVIEW_SQL,
    lifetimes.lifetime_percentiles: lifetimes_sql.LIFETIME_PERCENTILES_SQL,
    lifetimes.lifetime_outliers: lifetimes_sql.LIFETIME_OUTLIERS_SQL,
    lifetimes.longest_lasting_products: lifetimes_sql.LONGEST_LASTING_PRODUCTS_SQL,
    lifetimes.bike_model_lifetimes: lifetimes_sql.BIKE_MODEL_LIFETIMES_SQL,
    lifetimes.survival_curve: lifetimes_sql.SURVIVAL_CURVE_SQL,
    lifetimes.install_cohorts: lifetimes_sql.INSTALL_COHORTS_SQL,
    maintenance.replacement_due: maintenance_sql.REPLACEMENT_DUE_SQL,
    maintenance.spare_allocation: maintenance_sql.SPARE_ALLOCATION_SQL,
    maintenance.wear_out_forecast: maintenance_sql.WEAR_OUT_FORECAST_SQL,
    maintenance.replacement_gaps: maintenance_sql.REPLACEMENT_GAPS_SQL,
    maintenance.replaced_together: maintenance_sql.REPLACED_TOGETHER_SQL,
    timelines.time_in_service: timelines_sql.TIME_IN_SERVICE_SQL,
    timelines.monthly_installed_base: timelines_sql.MONTHLY_INSTALLED_BASE_SQL,
    timelines.component_moves: timelines_sql.COMPONENT_MOVES_SQL,
    timelines.service_visits: timelines_sql.SERVICE_VISITS_SQL,
    backups.status_history: backups_sql.STATUS_HISTORY_SQL,
    backups.usage_between_backups: backups_sql.USAGE_BETWEEN_BACKUPS_SQL,
    backups.backup_diff: backups_sql.BACKUP_DIFF_SQL,
    fetches.stream_detail_upsert: tables_sql.NEWEST_DOCUMENTS_SQL,
    fetches.stream_fetch_health: tables_sql.FETCH_HEALTH_SQL,
    fetches.stream_unpaired_fetches: tables_sql.UNPAIRED_FETCHES_SQL,
    runs.stream_run_gate: tables_sql.RUN_RELEASES_SQL,
    stock.stream_unretire_alerts: tables_sql.UNRETIRE_ALERTS_SQL,
    stock.stream_inventory: tables_sql.INVENTORY_SQL,
}

# Read the adversarial tables with a fractional-hour UTC offset, which must not affect any result.
TIME_ZONES = {"sample_dir": "UTC", "hostile_dir": "Asia/Kathmandu"}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently since each uses few cores."""

    def run_comparison(query, data_dir: str, time_zone: str) -> int:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        database = f"test_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)
        return assert_matches_sql(query(session, data_dir), data_dir, CASES[query])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_comparison,
            case["query"],
            request.getfixturevalue(case["tables"]),
            TIME_ZONES[case["tables"]],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", TIME_ZONES)
@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_result_matches_reference_sql(comparisons, query, tables):
    assert comparisons[query, tables].result() > 0
