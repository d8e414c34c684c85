"""Sources and sinks round-trip exactly; plans stay in the JVM, push filters into scans and prune columns."""

from __future__ import annotations

import os

import pytest

from tests.helpers import normalise
from wayfarer import cli
from wayfarer.operators import travel
from wayfarer.plans import loading, visits
from wayfarer.plans import travel as travel_jobs
from wayfarer.sources import files, reports as report_sources, writers
from wayfarer.sources.cohort import read_cohort
from wayfarer.sources.fact_lines import split_rejects


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_delimited_round_trip_keeps_commas_and_nulls(spark, data_root, scratch):
    facts = travel_jobs.airport_visits(spark, os.path.join(data_root, "odd"))
    out = os.path.join(scratch, "facts")
    writers.write_delimited(facts, out, null_value="\\N")
    back = spark.read.schema(facts.schema).option("nullValue", "\\N").csv(out)
    assert normalise(back.collect()) == normalise(facts.collect())
    with pytest.raises(Exception):
        writers.write_delimited(facts, out)
    writers.replace_output(facts.limit(3), out, fmt="text")
    assert spark.read.csv(out).count() == 3


def test_unquoted_text_splits_on_every_separator(spark, scratch):
    df = spark.createDataFrame([("A,B", 2, 5), (None, 3, 1)], "cities string, times int, tdid_cnt int")
    out = os.path.join(scratch, "report")
    writers.write_delimited(df, out, sep=":", quote=False, null_value="null")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["A,B:2:5", "null:3:1"]


def test_parquet_round_trip_and_replace(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "odd", "scenic_visits.parquet"))
    out = os.path.join(scratch, "visits")
    visits.run_visit_dedupe(spark, table, out)
    visits.run_visit_dedupe(spark, table, out)
    assert normalise(spark.read.parquet(out).collect()) == normalise(table.distinct().collect())


def test_text_sources(spark, scratch):
    cohort_dir = os.path.join(scratch, "cohort")
    os.makedirs(cohort_dir)
    with open(os.path.join(cohort_dir, "part.txt"), "w") as fh:
        fh.write("d1|7\n\n d2 |8|x\n")
    assert sorted(map(tuple, read_cohort(spark, cohort_dir).collect())) == [("d1", 7), ("d2", 8)]

    poi = os.path.join(scratch, "poi.json")
    with open(poi, "w") as fh:
        fh.write('{"poiid": "H1", "lng": 120.5, "lat": 30.25, "extra": 1}\n')
    assert [tuple(r) for r in files.scan_poi_json(spark, poi).collect()] == [("H1", 120.5, 30.25)]

    res = os.path.join(scratch, "res.txt")
    with open(res, "w") as fh:
        fh.write("t1,07,Alpha\nt2,12,Beta\n")
    got = report_sources.read_residency_text(spark, res)
    assert [tuple(r) for r in got.orderBy("tdid").collect()] == [("t1", 7, "Alpha"), ("t2", 12, "Beta")]
    with open(os.path.join(scratch, "bad.txt"), "w") as fh:
        fh.write("t1,seven,Alpha\n")
    with pytest.raises(Exception):
        report_sources.read_residency_text(spark, os.path.join(scratch, "bad.txt")).collect()


def test_residency_lines_parse_and_fail(spark):
    lines = spark.createDataFrame([("t1,07,Alpha",), ("t2,5,Beta",)], "line string")
    assert sorted(map(tuple, report_sources.parse_residency_lines(lines).collect())) == [("t1", 7, "Alpha"), ("t2", 5, "Beta")]
    bad = spark.createDataFrame([("t1,x,Alpha",)], "line string")
    with pytest.raises(Exception):
        report_sources.parse_residency_lines(bad).collect()


def test_combo_report_lines(spark, scratch):
    # Made-up report lines: cities, then times, count and an ignored extra token.
    lines = spark.createDataFrame([("A,B,3,10,x",), ("4,2",), ("",), ("C,1,7",)], "line string")
    ranked = loading.run_rank_combo_report(spark, lines, os.path.join(scratch, "ranked"))
    assert [tuple(r) for r in ranked.collect()] == [("A,B", 3, 10), ("C", 1, 7), ("", 4, 2)]
    text = os.path.join(scratch, "ranked.txt")
    loading.run_rank_combo_report(spark, lines, text, as_text=True)
    assert sorted(r.value for r in spark.read.text(text).collect()) == [":4:2", "A,B:3:10", "C:1:7"]
    with pytest.raises(Exception, match="lacks"):
        report_sources.parse_combo_report(spark.createDataFrame([("A,B,3",)], "line string")).collect()


def test_file_mode_appends_to_shared_fact_folder(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    sink = loading.FactSink(path=os.path.join(scratch, "travel_fact"))
    inputs = loading.TaskInputs(
        visits=spark.read.parquet(os.path.join(folder, "scenic_visits.parquet")),
        airports=spark.read.parquet(os.path.join(folder, "airport_sightings.parquet")),
        stations=spark.read.parquet(os.path.join(folder, "station_sightings.parquet")),
        fact_lines=spark.read.parquet(os.path.join(folder, "load_lines.parquet")),
    )
    air = loading.run_travel_task(inputs, loading.AIRPORT_MODE, 202403, sink).count()
    loading.run_travel_task(inputs, loading.AIRPORT_MODE, 202403, sink)
    loaded = loading.run_travel_task(inputs, loading.FILE_MODE, 202403, sink, rejects_path=os.path.join(scratch, "rejects")).count()
    assert sink.read(spark).count() == 2 * air + loaded
    _, rejected = split_rejects(inputs.fact_lines)
    assert spark.read.option("sep", "\t").csv(os.path.join(scratch, "rejects")).count() == rejected.count()
    with pytest.raises(ValueError):
        loading.run_travel_task(inputs, 5, 202403, sink)


NO_PYTHON = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = sorted(name for name in cli.JOBS if not name.endswith("_stream"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(cli.JOBS[name](spark, os.path.join(data_root, "sf0.001")))
    for bad in NO_PYTHON:
        assert bad not in plan


def test_month_filter_reaches_the_scan_and_columns_are_pruned(spark, data_root):
    df = loading.monthly_airport_load(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id,2024-03-01), LessThanOrEqual(date_id,2024-03-31)" in plan
    visits_scan = [line for line in plan.splitlines() if "scenic_visits" in line and "ReadSchema" in line]
    assert visits_scan and all("ReadSchema: struct<scenery_id:int,tdid:string,date_id:date>" in line for line in visits_scan)


def test_fact_columns_in_file_order(spark, data_root):
    df = travel_jobs.train_visits(spark, os.path.join(data_root, "sf0.001"))
    assert df.columns == list(travel.TRAVEL_FACT_COLUMNS)


def test_glob_filter_and_gzip_lines(spark, scratch):
    import gzip

    df = spark.createDataFrame([(1,), (2,)], "x int")
    df.write.option("compression", "gzip").parquet(os.path.join(scratch, "tables", "gz"))
    df.write.option("compression", "snappy").parquet(os.path.join(scratch, "tables", "snappy"))
    folder = os.path.join(scratch, "flat")
    os.makedirs(folder)
    for sub in ("gz", "snappy"):
        for name in os.listdir(os.path.join(scratch, "tables", sub)):
            if name.endswith(".parquet"):
                os.link(os.path.join(scratch, "tables", sub, name), os.path.join(folder, name))
    assert files.scan_parquet(spark, folder).count() == 4
    assert files.scan_parquet(spark, folder, glob="*.gz.parquet").count() == 2

    lines = os.path.join(scratch, "lines")
    os.makedirs(lines)
    with gzip.open(os.path.join(lines, "part.txt.gz"), "wt") as fh:
        fh.write("d1|7\n\n d2|8\n")
    assert files.scan_lines(spark, lines).count() == 2
    assert files.scan_lines(spark, lines, drop_empty=False).count() == 3


def test_residency_text_in_both_orders(spark, scratch):
    path = os.path.join(scratch, "res.txt")
    with open(path, "w") as fh:
        fh.write("t1,Alpha,07\n")
    got = report_sources.read_residency_text(spark, path, report_sources.DEVICE_CITY_TIMES).collect()
    assert [tuple(r) for r in got] == [("t1", 7, "Alpha")]


def test_monthly_reads_of_the_fact_folder_prune_partitions(spark, data_root, scratch):
    from pyspark.sql import functions as F

    folder = os.path.join(data_root, "sf0.01")
    sink = loading.FactSink(path=os.path.join(scratch, "travel_fact"))
    sink.append(loading.monthly_airport_load(spark, folder))
    march = sink.read(spark).where(F.col("month_id") == 202403)
    plan = _plan(march)
    assert "PartitionFilters: [isnotnull(month_id" in plan and "(month_id" in plan and "= 202403)" in plan
    expected = loading.monthly_airport_load(spark, folder).where(F.col("month_id") == 202403)
    assert normalise(march.collect()) == normalise(expected.collect())
