"""Sightings of devices outside the cohort never reach a shuffle, also when Spark broadcasts nothing by itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.operators import travel, visits
from wayfarer.functions.sketches import approx_distinct
from wayfarer.plans.tables import AIRPORT_SIGHTINGS, HOTEL_SIGHTINGS, STATION_SIGHTINGS, table
from wayfarer.sources.reports import parse_combo_report, parse_residency_lines
from wayfarer.functions.text import strip_control


@pytest.fixture
def no_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", [AIRPORT_SIGHTINGS, STATION_SIGHTINGS, HOTEL_SIGHTINGS])
def test_filter_is_in_the_scan_stage(spark, data_root, no_broadcasts, name):
    rows = table(spark, f"{data_root}/sf0.001", name)
    cohort = rows.select("tdid").distinct().orderBy("tdid").limit(5).withColumn("scenery_id", F.lit(1))
    kept = travel.of_cohort(rows, cohort)
    plan = kept._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    wanted = {r.tdid for r in cohort.collect()}
    assert {r.tdid for r in kept.collect()} == wanted and kept.count() == rows.where(F.col("tdid").isin(*wanted)).count()


def test_estimates_count_empty_device_ids(spark):
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", "x"), ("c", "")], "k string, tdid string")
    found = dict(map(tuple, rows.groupBy("k").agg(approx_distinct("tdid", 0.02)).collect()))
    assert found == {"a": 1, "b": 0, "c": 2}
    daily = visits.daily_visitor_sketches(rows.selectExpr("1 AS scenery_id", "DATE '2024-03-01' AS date_id", "tdid").where("tdid = ''"))
    assert visits.monthly_visitors_from_sketches(daily).first().devices == 1


def test_text_is_taken_as_it_stands(spark):
    lines = spark.createDataFrame([("t1,07,",), ('t2,5,"Q"',), ("t3,5, x ",)], "line string")
    assert [tuple(r) for r in parse_residency_lines(lines).collect()] == [("t1", 7, ""), ("t2", 5, '"Q"'), ("t3", 5, " x ")]
    trimmed = spark.createDataFrame([("\t a \u0085",), ("b  ",), (" c\n",)], "t string").select(strip_control("t"))
    assert [r[0] for r in trimmed.collect()] == ["a \u0085", "b  ", "c"]
    with pytest.raises(Exception, match="not an integer"):
        parse_combo_report(spark.createDataFrame([("x,5,99999999999",)], "line string")).collect()
