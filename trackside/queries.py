"""All built-in queries. Each takes a session and a folder of tables, and returns a DataFrame."""

from trackside.jobs.audit import export_delivered_figures
from trackside.jobs.export import export_database, export_json_batches
from trackside.jobs.extract import extract_raw_tables
from trackside.jobs.run import full_run
from trackside.jobs.transform import transform_processed_tables
from trackside.jobs.weather import weather_monthly
from trackside.plans.landing.ingest import ingest_lookup_files, ingest_punctuality_files
from trackside.plans.landing.records import check_landed_files
from trackside.plans.models.climate import climate_zones
from trackside.plans.models.forecast import route_late_forecast
from trackside.plans.models.label_linking import label_match_model
from trackside.plans.models.weather_delay import (
    disrupted_month_classifier,
    strike_months,
    weather_attributed_delays,
    weather_delay_regression,
)
from trackside.plans.punctuality.history import (
    publication_delays,
    punctuality_revision_history,
)
from trackside.plans.punctuality.network import (
    hub_travel_times,
    route_network_components,
    station_traffic_rank,
)
from trackside.plans.punctuality.quality import (
    complete_punctuality_records,
    null_profile,
    punctuality_csv_round_trip,
    punctuality_rule_violations,
)
from trackside.plans.punctuality.records import punctuality_date_range
from trackside.plans.punctuality.routes import (
    delay_cause_shares,
    route_delay_outliers,
    route_late_trends,
    route_reporting_gaps,
    worst_routes_by_month,
)
from trackside.plans.reports.enrichment import (
    punctuality_with_arrival_weather,
    punctuality_with_geography,
    punctuality_with_weather,
)
from trackside.plans.reports.territory import (
    department_monthly_weather,
    station_month_mart,
    territory_punctuality_totals,
)
from trackside.plans.reports.weather_effects import (
    late_rate_by_weather_band,
    weather_delay_correlation,
)
from trackside.plans.stations.geography import (
    best_commune_rows,
    catalogue_geography,
    commune_parent_resolution,
    first_department_rows,
    info_geo,
    normalize_codes,
)
from trackside.plans.stations.matching import (
    normalize_names,
    parse_positions,
    station_reference,
    stations_clean,
)
from trackside.plans.stations.upkeep import (
    alias_suggestions,
    catalogue_edition_changes,
    duplicate_lookup_keys,
    label_match_report,
    route_speed_check,
)
from trackside.plans.weather.coverage import (
    feed_archive_drift,
    nearest_weather_point,
    weather_archive_merge,
    weather_backfill_ranges,
    weather_fetch_requests,
)
from trackside.plans.weather.extremes import (
    approx_weather_percentiles,
    extreme_weather_days,
    heat_spells,
)
from trackside.plans.weather.feed import (
    position_monthly_weather,
    rolling_weather_week,
    station_daily_weather,
    weather_gap_fill,
)
from trackside.plans.weather.monthly import weather_anomalies
from trackside.plans.weather.responses import (
    check_weather_responses,
    unpack_weather_responses,
)
from trackside.streaming.landing import stream_landed_files
from trackside.streaming.punctuality import (
    stream_corrected_totals,
    stream_geography_enrichment,
    stream_records_with_gales,
    stream_unmatched_labels,
)
from trackside.streaming.weather import (
    stream_storm_episodes,
    stream_weather_month_close,
    stream_weather_responses,
)

__all__ = [
    "alias_suggestions",
    "approx_weather_percentiles",
    "best_commune_rows",
    "catalogue_edition_changes",
    "catalogue_geography",
    "check_landed_files",
    "check_weather_responses",
    "climate_zones",
    "commune_parent_resolution",
    "complete_punctuality_records",
    "delay_cause_shares",
    "department_monthly_weather",
    "disrupted_month_classifier",
    "duplicate_lookup_keys",
    "export_database",
    "export_delivered_figures",
    "export_json_batches",
    "extract_raw_tables",
    "extreme_weather_days",
    "feed_archive_drift",
    "first_department_rows",
    "full_run",
    "heat_spells",
    "hub_travel_times",
    "info_geo",
    "ingest_lookup_files",
    "ingest_punctuality_files",
    "label_match_model",
    "label_match_report",
    "late_rate_by_weather_band",
    "nearest_weather_point",
    "normalize_codes",
    "normalize_names",
    "null_profile",
    "parse_positions",
    "position_monthly_weather",
    "publication_delays",
    "punctuality_csv_round_trip",
    "punctuality_date_range",
    "punctuality_revision_history",
    "punctuality_rule_violations",
    "punctuality_with_arrival_weather",
    "punctuality_with_geography",
    "punctuality_with_weather",
    "rolling_weather_week",
    "route_delay_outliers",
    "route_late_forecast",
    "route_late_trends",
    "route_network_components",
    "route_reporting_gaps",
    "route_speed_check",
    "station_daily_weather",
    "station_month_mart",
    "station_reference",
    "station_traffic_rank",
    "stations_clean",
    "stream_corrected_totals",
    "stream_geography_enrichment",
    "stream_landed_files",
    "stream_records_with_gales",
    "stream_storm_episodes",
    "stream_unmatched_labels",
    "stream_weather_month_close",
    "stream_weather_responses",
    "strike_months",
    "territory_punctuality_totals",
    "transform_processed_tables",
    "unpack_weather_responses",
    "weather_anomalies",
    "weather_archive_merge",
    "weather_attributed_delays",
    "weather_backfill_ranges",
    "weather_delay_correlation",
    "weather_delay_regression",
    "weather_fetch_requests",
    "weather_gap_fill",
    "weather_monthly",
    "worst_routes_by_month",
]
