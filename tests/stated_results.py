"""Reference SQL for each query that has an exact expected result."""

from meterloom.queries import (
    consumption_sql,
    contracts,
    contracts_sql,
    deliveries,
    deliveries_sql,
    households,
    households_sql,
    metering,
    metering_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    metering.split_exchange_files: metering_sql.RECORDS,
    metering.build_reading_candidates: metering_sql.READING_CANDIDATES,
    metering.resolve_candidate_files: metering_sql.RESOLVED_CANDIDATES,
    metering.resolution_audit: metering_sql.RESOLUTION_AUDIT,
    metering.impute_hourly_series: metering_sql.IMPUTED_SERIES,
    metering.imputation_audit: metering_sql.IMPUTATION_AUDIT,
    metering.imputation_donors: metering_sql.IMPUTATION_DONORS,
    metering.repeated_timestamps: metering_sql.REPEATED_TIMESTAMPS,
    metering.decode_exchange_lines: metering_sql.DECODED_LINES,
    metering.quarantine_exchange_lines: metering_sql.QUARANTINED_LINES,
    metering.resolve_exchange_readings: metering_sql.SETTLED_READINGS,
    metering.monthly_import_export: metering_sql.MONTHLY_IMPORT_EXPORT,
    metering.exchange_to_hourly_series: metering_sql.EXCHANGE_SERIES,
    metering.exchange_series_dropping_bad_rows: metering_sql.LENIENT_EXCHANGE_SERIES,
    metering.rebuild_series_after_deliveries: metering_sql.REBUILT_SERIES,
    metering.trace_exchange_lines: deliveries_sql.LINE_FATES,
    metering.withdraw_exchange_files: deliveries_sql.SERIES_AFTER_WITHDRAWAL,
    deliveries.exchange_file_report: deliveries_sql.FILE_REPORT,
    deliveries.meter_failure_report: deliveries_sql.METER_REPORT,
    deliveries.summer_flag_mismatches: deliveries_sql.SUMMER_FLAG_MISMATCHES,
    deliveries.source_disagreement: deliveries_sql.SOURCE_DISAGREEMENT,
    deliveries.delivery_lag: deliveries_sql.DELIVERY_LAG,
    deliveries.restated_readings: deliveries_sql.RESTATED_READINGS,
    deliveries.resent_files: deliveries_sql.RESENT_FILES,
    deliveries.redelivery_families: deliveries_sql.REDELIVERY_FAMILIES,
    contracts.standardize_contracts: contracts_sql.CONTRACTS,
    contracts.standardize_contracts_all_periods: contracts_sql.CONTRACTS_ALL_PERIODS,
    contracts.preview_active_contracts: contracts_sql.FIRST_ACTIVE_CONTRACTS,
    contracts.contract_coverage_spans: contracts_sql.COVERAGE_SPANS,
    contracts.contract_profile_changes: contracts_sql.PROFILE_CHANGES,
    contracts.select_household_cohort: contracts_sql.COHORT,
    contracts.one_contract_per_meter: contracts_sql.SHORTEST_CONTRACT_PER_METER,
    contracts.coverage_survival: contracts_sql.COVERAGE_SURVIVAL,
    contracts.household_coverage_survival: contracts_sql.HOUSEHOLD_SURVIVAL,
    contracts.duplicate_contract_groups: contracts_sql.DUPLICATE_GROUPS,
    contracts.duplicate_contract_rows: contracts_sql.DUPLICATE_ROWS,
    households.gather_cohort_readings: households_sql.STUDY_READINGS,
    households.clean_household_readings: households_sql.CLEAN_READINGS,
    households.build_household_features: households_sql.FEATURES,
    households.household_features_single_contract: households_sql.SINGLE_CONTRACT_FEATURES,
    households.exchange_to_household_features: households_sql.FEATURES_FROM_EXCHANGE,
    households.cohort_funnel: households_sql.SELECTION_FUNNEL,
    households.screening_sensitivity: households_sql.SCREENING_LOSSES,
    households.cohort_data_completeness: households_sql.DATA_COMPLETENESS,
    households.near_zero_reading_counts: households_sql.NEAR_ZERO_COUNTS,
    households.top_column_values: households_sql.TOP_COLUMN_VALUES,
    streams.stream_split_exchange_files: metering_sql.RECORDS,
    streams.stream_distinct_entries: streams_sql.DISTINCT_ENTRIES,
    streams.stream_resolve_readings: metering_sql.SETTLED_READINGS,
    streams.stream_impute_series: metering_sql.IMPUTED_SERIES,
    streams.stream_reporting_gaps: streams_sql.REPORTING_GAPS,
    streams.stream_daily_consumption: consumption_sql.DAILY_TOTALS,
    streams.stream_zero_run_alerts: streams_sql.ZERO_RUN_ALERTS,
    streams.stream_cohort_readings: streams_sql.UNSCREENED_FEATURES,
}
