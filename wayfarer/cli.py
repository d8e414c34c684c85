"""Run one job over a folder of tables and write its result.

    python -m wayfarer.cli --list
    python -m wayfarer.cli top_city_ranking --tables /data/tables --output /out/top_city_ranking
    python -m wayfarer.cli tie_combinations --tables /data/tables --output /out/ties --format text --sep ";"

Results are written as Parquet (default) or as headerless delimited text, and
replace an earlier output at the same path. The warehouse loads have their own
command in :mod:`wayfarer.plans.loading`.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wayfarer.plans import audience, hotels, journeys, loading, reports, residency, travel, visits
from wayfarer.session import build_session
from wayfarer.sources.writers import replace_output
from wayfarer.streaming import jobs as streams

#: Every job of the package that reads a folder of tables, by name.
JOBS = {
    "airport_visits": travel.airport_visits,
    "train_visits": travel.train_visits,
    "sighting_days": travel.sighting_days,
    "travel_fact_monthly_summary": travel.travel_fact_monthly_summary,
    "hotel_stays": hotels.hotel_stays,
    "normalize_brands": hotels.normalize_brands,
    "pick_hotel": hotels.pick_hotel,
    "hotel_choice_by_scenery": hotels.hotel_choice_by_scenery,
    "hotel_coverage_gaps": hotels.hotel_coverage_gaps,
    "hotel_city_occupancy": hotels.hotel_city_occupancy,
    "parse_cohort_lines": loading.parse_cohort_lines,
    "cohort_quality_report": loading.cohort_quality_report,
    "rank_combo_report": loading.rank_combo_report,
    "travel_fact_file_load": loading.travel_fact_file_load,
    "fact_line_rejects": loading.fact_line_rejects,
    "fact_file_load_summary": loading.fact_file_load_summary,
    "monthly_airport_load": loading.monthly_airport_load,
    "monthly_train_load": loading.monthly_train_load,
    "travel_fact_file_round_trip": loading.travel_fact_file_round_trip,
    "monthly_travel_publish": loading.monthly_travel_publish,
    "visit_arrival_hubs": journeys.visit_arrival_hubs,
    "visitor_trips": journeys.visitor_trips,
    "hub_journey_flows": journeys.hub_journey_flows,
    "hub_peak_crowds": journeys.hub_peak_crowds,
    "attraction_bundles": visits.attraction_bundles,
    "visitor_forecast": visits.visitor_forecast,
    "poi_fence_devices": audience.poi_fence_devices,
    "implausible_devices": journeys.implausible_devices,
    "hotel_choice_tier_share": hotels.hotel_choice_tier_share,
    "yearly_residency_build": residency.yearly_residency_build,
    "monthly_cohort": visits.monthly_cohort,
    "visit_dedupe": visits.visit_dedupe,
    "daily_scenery_visitors": visits.daily_scenery_visitors,
    "approx_daily_scenery_visitors": visits.approx_daily_scenery_visitors,
    "scenery_monthly_visitors": visits.scenery_monthly_visitors,
    "approx_monthly_scenery_visitors": visits.approx_monthly_scenery_visitors,
    "repeat_visitors": visits.repeat_visitors,
    "pivot_max": visits.pivot_max,
    "device_count": residency.device_count,
    "approx_device_count": residency.approx_device_count,
    "city_count_histogram": residency.city_count_histogram,
    "city_devices": residency.city_devices,
    "approx_city_devices": residency.approx_city_devices,
    "city_ranking": residency.city_ranking,
    "times_histogram": residency.times_histogram,
    "tied_device_count": residency.tied_device_count,
    "tie_combinations": residency.tie_combinations,
    "tie_subset_support": residency.tie_subset_support,
    "tie_overlap_groups": residency.tie_overlap_groups,
    "top_cities": residency.top_cities,
    "top_city_distribution": residency.top_city_distribution,
    "shared_city_devices": residency.shared_city_devices,
    "city_times_devices": residency.city_times_devices,
    "exact_combination_devices": residency.exact_combination_devices,
    "approx_combination_devices": residency.approx_combination_devices,
    "approx_cities_by_times": residency.approx_cities_by_times,
    "top_city_ranking": residency.top_city_ranking,
    "concat_by_key": residency.concat_by_key,
    "scenery_poi_matches": audience.scenery_poi_matches,
    "poi_devices": audience.poi_devices,
    "poi_reach_by_month": audience.poi_reach_by_month,
    "fence_overlap": audience.fence_overlap,
    "fence_overlap_matrix": audience.fence_overlap_matrix,
    "hub_daily_devices": reports.hub_daily_devices,
    "sighting_month_profile": reports.sighting_month_profile,
    "scenery_travel_mode_mix": reports.scenery_travel_mode_mix,
    "scenery_top_hubs": reports.scenery_top_hubs,
    "visitor_home_city": reports.visitor_home_city,
    "scenery_airport_monthly": reports.scenery_airport_monthly,
    "hotel_brand_share": reports.hotel_brand_share,
    "scenery_stay_cities": reports.scenery_stay_cities,
    "stay_length_distribution": reports.stay_length_distribution,
    "airport_visits_stream": streams.airport_visits_stream,
    "train_visits_stream": streams.train_visits_stream,
    "hub_daily_devices_stream": streams.hub_daily_devices_stream,
    "visit_dedupe_stream": streams.visit_dedupe_stream,
}


def run(
    spark,
    job: str,
    tables: str,
    output: str,
    fmt: str = "parquet",
    sep: str = ",",
    null_value: str = "",
    month: int | None = None,
    tz: str | None = None,
):
    """Run ``job`` over ``tables`` and replace ``output`` with its result; returns the result.

    ``month`` (``yyyyMM``) and ``tz`` are passed to jobs that take them and
    rejected for jobs that do not.
    """
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; see --list")
    accepted = inspect.signature(JOBS[job]).parameters
    options = {name: value for name, value in (("month", month), ("tz", tz)) if value is not None}
    for name in options:
        if name not in accepted:
            raise ValueError(f"job {job!r} takes no {name}")
    result = JOBS[job](spark, tables, **options)
    if fmt == "parquet":
        replace_output(result, output)
    else:
        replace_output(result, output, fmt="text", sep=sep, null_value=null_value)
    return result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one job over a folder of Parquet tables and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="output folder (replaced)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--sep", default=",", help="field separator for text output")
    parser.add_argument("--null-value", default="", help="spelling of NULL in text output")
    parser.add_argument("--month", type=int, help="yyyyMM, for the monthly jobs")
    parser.add_argument("--tz", help="time zone of calendar days, for the jobs that derive days")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("a job, --tables and --output are required")
    run(build_session(), args.job, args.tables, args.output, args.format, args.sep, args.null_value, args.month, args.tz)
    return 0


if __name__ == "__main__":
    sys.exit(main())
