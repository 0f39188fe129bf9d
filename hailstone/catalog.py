"""Registry of built-in jobs, grouped by category."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hailstone.plans.exploration import estimates, fares, first_look
from hailstone.plans.landing import exports, land
from hailstone.plans.loading import audits, daily, ingest, repair
from hailstone.plans.marts import curated, demand, revenue, routes
from hailstone.plans.models import anomalies, trips, zones
from hailstone.plans.permits import events, fields
from hailstone.plans.places import flatten, spatial
from hailstone.plans.quality import metrics, named_tables, review, validation
from hailstone.plans.weather import nested, series
from hailstone.streaming import incidents, routing, totals

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "Landing and export": [
        land.land_all_sources,
        land.land_trip_months,
        land.land_weather_hourly,
        exports.export_clean_trips,
        exports.export_permits_text,
        exports.register_tables,
    ],
    "Loading": [
        daily.daily_run,
        ingest.ingest_trips,
        ingest.ingest_weather,
        ingest.ingest_zones,
        ingest.backfill_trips,
        ingest.backfill_weather,
        daily.revalidate_after_reload,
        repair.drop_repeated_loads,
        repair.reload_changed_days,
        repair.fill_weather_days,
        repair.compact_trips,
        audits.unloadable_trips,
        audits.partition_content_diff,
        audits.partition_volume_alerts,
        audits.zone_lookup_changes,
        audits.audit_json_fields,
    ],
    "Quality": [
        validation.validate_task,
        validation.validate_trips,
        validation.validate_weather,
        validation.validate_zones,
        validation.validate_permits,
        validation.quarantine_all_sources,
        named_tables.catalog_quality_run,
        review.restore_quarantined_trips,
        review.replay_quarantined_trips,
        review.quarantine_review_sample,
        metrics.dq_daily_metrics,
        metrics.dq_rule_counts,
        metrics.dq_reasons_by_vendor,
        metrics.dq_rule_change_impact,
        metrics.unknown_zone_ids,
    ],
    "Exploration": [
        first_look.explore_trip_files,
        first_look.trip_column_profile,
        first_look.trips_with_missing_values,
        first_look.negative_fare_trips,
        first_look.preview_trips,
        first_look.source_shapes,
        fares.fare_outliers,
        fares.fare_reversals,
        fares.fare_total_mismatches,
        fares.monthly_value_drift,
        estimates.approx_fare_quartiles,
        estimates.approx_column_cardinality,
        estimates.approx_busy_routes,
        estimates.approx_routes_by_period,
    ],
    "Weather": [
        nested.slice_weather_days,
        nested.flatten_weather_typed,
        nested.city_hourly_weather,
        series.upsert_weather_hourly,
        series.fill_weather_gaps,
        series.daily_weather_summary,
        series.weather_site_bias,
        series.weather_refetch_list,
    ],
    "Permits": [
        events.latest_permits,
        events.upsert_permits,
        fields.ingest_permit_files,
    ],
    "Places": [
        flatten.flatten_pois,
        flatten.flatten_pois_wide,
        flatten.poi_tag_profile,
        flatten.merge_poi_extracts,
        spatial.select_pois,
        spatial.pois_in_areas,
        spatial.zone_poi_demand,
        spatial.nearest_transit_stop,
        spatial.poi_clusters,
    ],
    "Marts": [
        curated.curated_trips,
        revenue.zone_daily_revenue,
        revenue.refresh_daily_revenue,
        revenue.borough_flow_totals,
        demand.hourly_demand_with_weather,
        demand.peak_trips_in_progress,
        demand.rain_demand_lift,
        demand.permit_window_pickups,
        routes.top_destinations,
        routes.route_travel_times,
        routes.zone_flow_rank,
        routes.zone_fastest_paths,
        routes.congestion_fee_impact,
    ],
    "Models": [
        trips.fare_model,
        trips.trip_duration_model,
        trips.generous_tip_model,
        zones.zone_demand_forecast,
        zones.zone_demand_clusters,
        anomalies.trip_anomaly_scores,
    ],
    "Streaming": [
        routing.stream_ingest_trips,
        routing.stream_validate_trips,
        routing.stream_validate_weather,
        totals.stream_hourly_zone_demand,
        totals.stream_reject_rate_alerts,
        totals.stream_trips_with_weather,
        incidents.stream_reject_incidents,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
