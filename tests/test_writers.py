"""The writing jobs leave on disk exactly the rows they compute, in the stated formats."""

from __future__ import annotations

import os

import pytest

from tests.helpers import normalise
from wayfarer.operators import travel
from wayfarer.plans import audience, hotels, loading, residency, visits
from wayfarer.plans import travel as travel_jobs
from wayfarer.schemas import TABLE_SCHEMAS
from wayfarer.sources.files import table_path


def _lines_as_text(spark, folder, name, out):
    """Write a table of text lines as plain text files, as an export would arrive."""
    spark.read.parquet(table_path(folder, name)).select("line").write.text(out)
    return out


def test_travel_fact_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    cohort = _lines_as_text(spark, folder, "cohort_lines", os.path.join(scratch, "cohort"))
    out = os.path.join(scratch, "airport")
    written = travel_jobs.run_travel_facts(spark, table_path(folder, "airport_sightings"), cohort, out, travel.AIRPORT)
    back = spark.read.schema(written.schema).csv(out)
    expected = travel_jobs.airport_visits(spark, folder)
    assert back.count() == expected.count()
    assert normalise(back.select("tdid", "scenery_id", "id", "date_id").collect()) == normalise(
        expected.select("tdid", "scenery_id", "id", "date_id").collect()
    )


def test_hotel_fact_files_replace_earlier_output(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    cohort = _lines_as_text(spark, folder, "cohort_lines", os.path.join(scratch, "cohort"))
    coords = spark.read.parquet(table_path(folder, "poi_points"))
    brands = spark.read.parquet(table_path(folder, "brand_entries"))
    out = os.path.join(scratch, "hotels")
    for _ in range(2):
        written = hotels.run_hotel_stays(spark, table_path(folder, "hotel_sightings"), cohort, coords, brands, out)
    back = spark.read.schema(written.schema).option("nullValue", "\\N").csv(out)
    assert normalise(back.collect()) == normalise(hotels.hotel_stays(spark, folder).collect())


def test_residency_outputs(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    table = spark.read.schema(TABLE_SCHEMAS["residency"]).parquet(table_path(folder, "residency"))
    ties = residency.run_tie_combinations(spark, table, os.path.join(scratch, "ties"))
    back = spark.read.schema(ties.schema).option("sep", ";").csv(os.path.join(scratch, "ties"))
    assert normalise(back.collect()) == normalise(ties.collect())

    tops = residency.run_top_cities(spark, table, os.path.join(scratch, "tops"))
    assert normalise(spark.read.parquet(os.path.join(scratch, "tops")).collect()) == normalise(tops.collect())

    reports = residency.run_parquet_reports(spark, table, os.path.join(scratch, "reports"))
    for name in reports:
        stored = spark.read.parquet(os.path.join(scratch, "reports", name))
        assert stored.columns == reports[name].columns
    exact = residency.top_city_distribution(spark, folder)
    stored = spark.read.parquet(os.path.join(scratch, "reports", "top_city_distribution"))
    assert normalise(stored.collect()) == normalise(exact.collect())


def test_poi_match_text_and_visit_sketches(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    matches = audience.run_scenery_poi_matches(spark, folder, os.path.join(scratch, "matches"))
    back = spark.read.schema(matches.schema).csv(os.path.join(scratch, "matches"))
    assert normalise(back.collect()) == normalise(matches.collect())

    table = spark.read.parquet(table_path(folder, "scenic_visits"))
    visits.run_daily_visitor_sketches(spark, table, os.path.join(scratch, "sketches"))
    from wayfarer.operators.visits import monthly_visitors_from_sketches

    stored = monthly_visitors_from_sketches(spark.read.parquet(os.path.join(scratch, "sketches")))
    assert normalise(stored.collect()) == normalise(visits.approx_monthly_scenery_visitors(spark, folder).collect())


def test_load_command(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "travel_fact")
    assert loading.main(["--mode", "1", "--month", "202403", "--tables", folder, "--fact-path", target]) == 0
    stored = loading.FactSink(path=target).read(spark)
    assert normalise(stored.collect()) == normalise(loading.monthly_train_load(spark, folder).collect())
    assert any(name.startswith("month_id=") for name in os.listdir(target))


def test_load_command_uses_days_of_the_given_zone(spark, data_root, scratch):
    folder, target = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "travel_fact")
    assert loading.main(["--mode", "0", "--month", "202403", "--tables", folder, "--fact-path", target, "--tz", "+08:00"]) == 0
    inputs = [spark.read.parquet(table_path(folder, name)) for name in ("scenic_visits", "airport_sightings")]
    expected = loading.monthly_travel_load(*inputs, 202403, 0, "+08:00")
    assert normalise(loading.FactSink(path=target).read(spark).collect()) == normalise(expected.collect())


def test_connection_properties():
    assert loading.jdbc_properties(["user=loader", "options=a=b"]) == {"user": "loader", "options": "a=b"}  # made up for the test
    with pytest.raises(ValueError, match="driver"):
        loading.jdbc_properties(["driver"])


def test_statistics_from_stored_top_rows(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    table = spark.read.schema(TABLE_SCHEMAS["residency"]).parquet(table_path(folder, "residency"))
    residency.run_top_cities(spark, table, os.path.join(scratch, "tops"))
    stats = residency.run_top_row_statistics(spark, os.path.join(scratch, "tops"), os.path.join(scratch, "stats"))
    assert set(stats) == {"shared_city_devices", "city_times_devices", "approx_combination_devices", "approx_cities_by_times"}
    for name, job in (("shared_city_devices", residency.shared_city_devices), ("city_times_devices", residency.city_times_devices)):
        stored = spark.read.parquet(os.path.join(scratch, "stats", name))
        assert normalise(stored.collect()) == normalise(job(spark, folder).collect())
    combos = spark.read.parquet(os.path.join(scratch, "stats", "approx_combination_devices"))
    assert combos.count() == residency.exact_combination_devices(spark, folder).count()


def test_travel_task_appends_all_three_modes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = loading.travel_task(spark, folder)
    parts = (
        loading.monthly_airport_load(spark, folder)
        .unionByName(loading.monthly_train_load(spark, folder))
        .unionByName(loading.travel_fact_file_load(spark, folder))
    )
    assert normalise(got.collect()) == normalise(parts.collect())


def test_command_line_runner(spark, data_root, scratch):
    from wayfarer import cli

    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "ranking")
    assert cli.main(["city_ranking", "--tables", folder, "--output", out]) == 0
    assert normalise(spark.read.parquet(out).collect()) == normalise(residency.city_ranking(spark, folder).collect())
    text = os.path.join(scratch, "ties")
    assert cli.main(["tie_combinations", "--tables", folder, "--output", text, "--format", "text", "--sep", ";"]) == 0
    assert spark.read.text(text).count() == residency.tie_combinations(spark, folder).count()
    april = os.path.join(scratch, "april")
    assert cli.main(["monthly_cohort", "--tables", folder, "--output", april, "--month", "202404"]) == 0
    assert normalise(spark.read.parquet(april).collect()) == normalise(visits.monthly_cohort(spark, folder, 202404).collect())
    with pytest.raises(ValueError):
        cli.run(spark, "device_count", folder, os.path.join(scratch, "x"), month=202404)


def test_file_mode_reads_text_fact_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    files = _lines_as_text(spark, folder, "load_lines", os.path.join(scratch, "facts_in"))
    target = os.path.join(scratch, "travel_fact")
    argv = ["--mode", "2", "--tables", folder, "--fact-path", target, "--fact-files", files]
    assert loading.main(argv + ["--rejects-path", os.path.join(scratch, "rejects")]) == 0
    assert normalise(loading.FactSink(path=target).read(spark).collect()) == normalise(loading.travel_fact_file_load(spark, folder).collect())


def test_fact_command_from_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    cohort = _lines_as_text(spark, folder, "cohort_lines", os.path.join(scratch, "cohort"))
    out = os.path.join(scratch, "rail")
    argv = ["--kind", "1", "--sightings", table_path(folder, "station_sightings"), "--cohort", cohort, "--output", out]
    assert travel_jobs.main(argv) == 0
    expected = travel_jobs.train_visits(spark, folder)
    assert spark.read.csv(out).count() == expected.count()

    coords = os.path.join(scratch, "coords.json")
    spark.read.parquet(table_path(folder, "poi_points")).write.json(coords)
    hotel_out = os.path.join(scratch, "hotels")
    argv = ["--kind", "2", "--sightings", table_path(folder, "hotel_sightings"), "--cohort", cohort, "--output", hotel_out,
            "--coords", coords, "--brands", table_path(folder, "brand_entries")]
    assert travel_jobs.main(argv) == 0
    assert spark.read.csv(hotel_out).count() == hotels.hotel_stays(spark, folder).count()


def test_fence_files_overlap(spark, scratch):
    # Made-up device lists: one shared device, one with a trailing space, one repeat, one empty line.
    a, b = os.path.join(scratch, "a.txt"), os.path.join(scratch, "b.txt")
    with open(a, "w") as fh:
        fh.write("d1\nd2\nd2\n\nd3 \n")
    with open(b, "w") as fh:
        fh.write("d2\nd3\n")
    got = audience.fence_files_overlap(spark, a, b).first()
    assert (got.a_cnt, got.b_cnt, got.overlap_cnt) == (3, 2, 1)
