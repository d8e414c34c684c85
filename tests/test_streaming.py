"""Streaming jobs: a stop and restart between file arrivals loses and repeats nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.helpers import normalise
from wayfarer.operators import activity, travel, visits
from wayfarer.sources.cohort import cohort_pairs
from wayfarer.streaming import jobs


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, returned as paths in arrival order."""
    indexed = df.withColumn("__part", F.abs(F.hash(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        indexed.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, source, inbox, name):
    """Link one prepared file into the watched folder under a new name, as an upstream drop would."""
    data = [f for f in os.listdir(source) if f.endswith(".parquet")][0]
    os.link(os.path.join(source, data), os.path.join(inbox, f"{name}.parquet"))


def test_fact_stream_survives_restart(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    sightings = spark.read.parquet(os.path.join(folder, "airport_sightings.parquet"))
    # Repeat some rows so the same sighting-days arrive in different batches.
    sightings = sightings.unionByName(sightings.sample(0.2, seed=3))
    cohort = cohort_pairs(spark.read.parquet(os.path.join(folder, "cohort_lines.parquet")))
    parts = _split(sightings, os.path.join(scratch, "prepared"), 4)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")

    def run():
        stream = jobs.read_stream(spark, inbox, max_files_per_trigger=1, schema_path=parts[0])
        facts = jobs.travel_facts_stream(stream, cohort, travel.AIRPORT)
        jobs.start_append(facts, out, ckpt).awaitTermination()

    _arrive(spark, parts[0], inbox, "a")
    _arrive(spark, parts[1], inbox, "b")
    run()
    first = spark.read.parquet(out).count()
    _arrive(spark, parts[2], inbox, "c")
    _arrive(spark, parts[3], inbox, "d")
    run()
    run()
    got = spark.read.parquet(out)
    expected = travel.airport_visits(sightings, cohort)
    assert first > 0
    assert got.count() == got.distinct().count()
    assert normalise(got.collect()) == normalise(expected.collect())


def test_visit_dedupe_stream_writes_each_visit_once(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "odd", "scenic_visits.parquet"))
    doubled = table.unionByName(table)
    parts = _split(doubled.withColumn("__copy", F.monotonically_increasing_id()), os.path.join(scratch, "prepared"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        _arrive(spark, part, inbox, f"p{i}")
        stream = jobs.read_stream(spark, inbox, max_files_per_trigger=1, schema_path=parts[0])
        jobs.start_append(jobs.visit_dedupe_stream_df(stream), out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert normalise(got.collect()) == normalise(visits.dedupe_visits(table).collect())


def test_hub_counts_stream_updates_late_days(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "airport_sightings.parquet"))
    parts = _split(table, os.path.join(scratch, "prepared"), 3)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    out, ckpt = os.path.join(scratch, "changes"), os.path.join(scratch, "ckpt")
    for i, part in enumerate(parts):
        _arrive(spark, part, inbox, f"p{i}")
        stream = jobs.read_stream(spark, inbox, max_files_per_trigger=1, schema_path=parts[0])
        jobs.start_changelog(jobs.hub_daily_counts_stream(stream), out, ckpt).awaitTermination()
    got = jobs.latest_counts(spark.read.parquet(out))
    expected = activity.hub_daily_devices(table, table.where(F.lit(False))).where("travel_type = 0").drop("travel_type")
    assert normalise(got.collect()) == normalise(expected.collect())
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 3


def test_started_fact_stream_runs_to_the_end_of_available_files(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    stations = spark.read.parquet(os.path.join(folder, "station_sightings.parquet"))
    inbox = os.path.join(scratch, "inbox")
    stations.repartition(3).write.parquet(inbox)
    cohort = cohort_pairs(spark.read.parquet(os.path.join(folder, "cohort_lines.parquet")))
    out, ckpt = os.path.join(scratch, "facts"), os.path.join(scratch, "ckpt")
    query = jobs.start_travel_fact_stream(spark, inbox, cohort, out, ckpt, travel.RAILWAY, available_now=True, max_files_per_trigger=1)
    query.awaitTermination()
    stored = spark.read.parquet(out).select(*travel.TRAVEL_FACT_COLUMNS)
    assert normalise(stored.collect()) == normalise(travel.train_visits(stations, cohort).collect())
    assert any(name.startswith("month_id=") for name in os.listdir(out))
