"""Every job with a SQL statement of its result gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from tests.helpers import duck_views, normalise
from wayfarer.plans import audience, hotels, journeys, loading, reports, residency, travel, visits
from wayfarer.streaming import jobs as streams

CASES = {
    "airport_visits": (travel.airport_visits, travel.AIRPORT_VISITS_SQL),
    "train_visits": (travel.train_visits, travel.TRAIN_VISITS_SQL),
    "sighting_days": (travel.sighting_days, travel.SIGHTING_DAYS_SQL),
    "travel_fact_monthly_summary": (travel.travel_fact_monthly_summary, travel.TRAVEL_FACT_MONTHLY_SUMMARY_SQL),
    "hotel_stays": (hotels.hotel_stays, hotels.HOTEL_STAYS_SQL),
    "normalize_brands": (hotels.normalize_brands, hotels.NORMALIZE_BRANDS_SQL),
    "pick_hotel": (hotels.pick_hotel, hotels.PICK_HOTEL_SQL),
    "hotel_choice_by_scenery": (hotels.hotel_choice_by_scenery, hotels.HOTEL_CHOICE_BY_SCENERY_SQL),
    "hotel_choice_tier_share": (hotels.hotel_choice_tier_share, hotels.HOTEL_CHOICE_TIER_SHARE_SQL),
    "yearly_residency_build": (residency.yearly_residency_build, residency.YEARLY_RESIDENCY_BUILD_SQL),
    "hotel_coverage_gaps": (hotels.hotel_coverage_gaps, hotels.HOTEL_COVERAGE_GAPS_SQL),
    "hotel_city_occupancy": (hotels.hotel_city_occupancy, hotels.HOTEL_CITY_OCCUPANCY_SQL),
    "parse_cohort_lines": (loading.parse_cohort_lines, loading.PARSE_COHORT_LINES_SQL),
    "cohort_quality_report": (loading.cohort_quality_report, loading.COHORT_QUALITY_REPORT_SQL),
    "rank_combo_report": (loading.rank_combo_report, loading.RANK_COMBO_REPORT_SQL),
    "travel_fact_file_load": (loading.travel_fact_file_load, loading.TRAVEL_FACT_FILE_LOAD_SQL),
    "fact_line_rejects": (loading.fact_line_rejects, loading.FACT_LINE_REJECTS_SQL),
    "fact_file_load_summary": (loading.fact_file_load_summary, loading.FACT_FILE_LOAD_SUMMARY_SQL),
    "monthly_airport_load": (loading.monthly_airport_load, loading.MONTHLY_AIRPORT_LOAD_SQL),
    "monthly_train_load": (loading.monthly_train_load, loading.MONTHLY_TRAIN_LOAD_SQL),
    "travel_fact_file_round_trip": (loading.travel_fact_file_round_trip, loading.TRAVEL_FACT_FILE_ROUND_TRIP_SQL),
    "monthly_travel_publish": (loading.monthly_travel_publish, loading.MONTHLY_TRAVEL_PUBLISH_SQL),
    "visit_arrival_hubs": (journeys.visit_arrival_hubs, journeys.VISIT_ARRIVAL_HUBS_SQL),
    "visitor_trips": (journeys.visitor_trips, journeys.VISITOR_TRIPS_SQL),
    "hub_journey_flows": (journeys.hub_journey_flows, journeys.HUB_JOURNEY_FLOWS_SQL),
    "hub_peak_crowds": (journeys.hub_peak_crowds, journeys.HUB_PEAK_CROWDS_SQL),
    "implausible_devices": (journeys.implausible_devices, journeys.IMPLAUSIBLE_DEVICES_SQL),
    "monthly_cohort": (visits.monthly_cohort, visits.MONTHLY_COHORT_SQL),
    "visit_dedupe": (visits.visit_dedupe, visits.VISIT_DEDUPE_SQL),
    "daily_scenery_visitors": (visits.daily_scenery_visitors, visits.DAILY_SCENERY_VISITORS_SQL),
    "scenery_monthly_visitors": (visits.scenery_monthly_visitors, visits.SCENERY_MONTHLY_VISITORS_SQL),
    "repeat_visitors": (visits.repeat_visitors, visits.REPEAT_VISITORS_SQL),
    "pivot_max": (visits.pivot_max, visits.PIVOT_MAX_SQL),
    "device_count": (residency.device_count, residency.DEVICE_COUNT_SQL),
    "city_count_histogram": (residency.city_count_histogram, residency.CITY_COUNT_HISTOGRAM_SQL),
    "city_devices": (residency.city_devices, residency.CITY_DEVICES_SQL),
    "city_ranking": (residency.city_ranking, residency.CITY_RANKING_SQL),
    "times_histogram": (residency.times_histogram, residency.TIMES_HISTOGRAM_SQL),
    "tied_device_count": (residency.tied_device_count, residency.TIED_DEVICE_COUNT_SQL),
    "tie_combinations": (residency.tie_combinations, residency.TIE_COMBINATIONS_SQL),
    "tie_subset_support": (residency.tie_subset_support, residency.TIE_SUBSET_SUPPORT_SQL),
    "top_cities": (residency.top_cities, residency.TOP_CITIES_SQL),
    "top_city_distribution": (residency.top_city_distribution, residency.TOP_CITY_DISTRIBUTION_SQL),
    "shared_city_devices": (residency.shared_city_devices, residency.SHARED_CITY_DEVICES_SQL),
    "city_times_devices": (residency.city_times_devices, residency.CITY_TIMES_DEVICES_SQL),
    "exact_combination_devices": (residency.exact_combination_devices, residency.EXACT_COMBINATION_DEVICES_SQL),
    "top_city_ranking": (residency.top_city_ranking, residency.TOP_CITY_RANKING_SQL),
    "concat_by_key": (residency.concat_by_key, residency.CONCAT_BY_KEY_SQL),
    "scenery_poi_matches": (audience.scenery_poi_matches, audience.SCENERY_POI_MATCHES_SQL),
    "poi_devices": (audience.poi_devices, audience.POI_DEVICES_SQL),
    "poi_reach_by_month": (audience.poi_reach_by_month, audience.POI_REACH_BY_MONTH_SQL),
    "poi_fence_devices": (audience.poi_fence_devices, audience.POI_FENCE_DEVICES_SQL),
    "fence_overlap": (audience.fence_overlap, audience.FENCE_OVERLAP_SQL),
    "fence_overlap_matrix": (audience.fence_overlap_matrix, audience.FENCE_OVERLAP_MATRIX_SQL),
    "hub_daily_devices": (reports.hub_daily_devices, reports.HUB_DAILY_DEVICES_SQL),
    "sighting_month_profile": (reports.sighting_month_profile, reports.SIGHTING_MONTH_PROFILE_SQL),
    "scenery_travel_mode_mix": (reports.scenery_travel_mode_mix, reports.SCENERY_TRAVEL_MODE_MIX_SQL),
    "scenery_top_hubs": (reports.scenery_top_hubs, reports.SCENERY_TOP_HUBS_SQL),
    "visitor_home_city": (reports.visitor_home_city, reports.VISITOR_HOME_CITY_SQL),
    "scenery_airport_monthly": (reports.scenery_airport_monthly, reports.SCENERY_AIRPORT_MONTHLY_SQL),
    "hotel_brand_share": (reports.hotel_brand_share, reports.HOTEL_BRAND_SHARE_SQL),
    "scenery_stay_cities": (reports.scenery_stay_cities, reports.SCENERY_STAY_CITIES_SQL),
    "stay_length_distribution": (reports.stay_length_distribution, reports.STAY_LENGTH_DISTRIBUTION_SQL),
    "airport_visits_stream": (streams.airport_visits_stream, travel.AIRPORT_VISITS_SQL),
    "train_visits_stream": (streams.train_visits_stream, travel.TRAIN_VISITS_SQL),
    "hub_daily_devices_stream": (streams.hub_daily_devices_stream, streams.HUB_DAILY_DEVICES_STREAM_SQL),
    "visit_dedupe_stream": (streams.visit_dedupe_stream, visits.VISIT_DEDUPE_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck_views(os.path.join(data_root, f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, connections, folder, name):
    job, sql = CASES[name]
    got = job(spark, os.path.join(data_root, folder))
    expected = connections[folder].sql(sql).fetchall()
    assert normalise(got.collect()) == normalise(expected)
