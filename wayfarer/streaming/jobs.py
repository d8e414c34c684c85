"""Streaming jobs: travel facts, hub activity and visit deduplication maintained as files arrive.

Each job reads new Parquet files of one table as a stream, keeps its progress
and state in a checkpoint folder, and writes to an output folder:

- Fact streams deduplicate sighting-days with streaming state *before* the
  stream-static join with the cohort, so the state holds distinct
  sighting-days (not the fanned-out facts), and append to a Parquet sink,
  partitioned by month, whose commit log makes a restart neither lose nor
  repeat rows.
- The hub activity stream deduplicates (hub, day, device) in state and keeps
  a running count per (hub, day); late rows update old days. Each micro-batch
  writes its changed counts into its own ``batch_id`` partition with a
  partition overwrite, so a replayed batch rewrites the same rows, and the
  current result is the latest batch's count per key.
- The visit stream writes every distinct visit exactly once, however late
  a repeat arrives.

State lives in the state store configured for the session; a RocksDB store
(see :mod:`wayfarer.session`) keeps large state on local disk and checkpoints
it with the query. The ``*_stream`` job functions run a query until all
available files are processed (``availableNow``) and return the output read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.calendar import visit_days
from wayfarer.operators import travel
from wayfarer.plans.tables import AIRPORT_SIGHTINGS, COHORT_LINES, SCENIC_VISITS, STATION_SIGHTINGS, sighting_instants_sql, table
from wayfarer.schemas import TABLE_SCHEMAS
from wayfarer.session import FAN_OUT_CONF, new_work_dir, session_conf
from wayfarer.sources.cohort import cohort_pairs
from wayfarer.sources.files import table_path

#: Running distinct devices per airport and UTC day.
HUB_DAILY_DEVICES_STREAM_SQL = f"""
SELECT id, CAST(epoch_ms(t) AS DATE) AS date_id, CAST(count(DISTINCT tdid) AS BIGINT) AS devices
FROM ({sighting_instants_sql(AIRPORT_SIGHTINGS, "tdid, id")}) GROUP BY 1, 2
"""


def read_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    schema_path: str | None = None,
    schema=None,
) -> DataFrame:
    """Stream the Parquet files arriving in the folder ``path`` (only names matching ``glob`` if given).

    A stream needs its schema up front: ``schema`` if given, else the schema of
    the files already present at ``schema_path`` (default ``path``).
    """
    schema = schema or spark.read.parquet(schema_path or path).schema
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


#: Files taken per micro-batch by default, so a large backlog is processed in bounded batches.
DEFAULT_MAX_FILES_PER_TRIGGER = 1000


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER
) -> DataFrame:
    """Stream table ``name`` of a data folder, stored as a folder of files or as one local file."""
    path = table_path(folder, name)
    schema = TABLE_SCHEMAS.get(name)
    if "://" not in path and os.path.isfile(path):
        return read_stream(spark, folder, max_files_per_trigger, glob=os.path.basename(path), schema_path=path, schema=schema)
    return read_stream(spark, path, max_files_per_trigger, schema=schema)


def travel_facts_stream(sightings: DataFrame, cohort: DataFrame, travel_type: int, tz: str = "UTC") -> DataFrame:
    """Streaming travel facts: distinct sighting-days of cohort devices (stateful) joined to the static cohort."""
    rows = travel.filter_has_poi(sightings) if travel_type == travel.RAILWAY else sightings
    pairs = cohort.select("tdid", "scenery_id").dropDuplicates()
    days = travel.explode_visit_days(travel.of_cohort(rows, pairs), ("tdid", *travel.HUB_COLUMNS), tz).dropDuplicates()
    return travel.project_travel_fact(travel.join_cohort(days, pairs), travel_type)


def start_append(
    df: DataFrame, output: str, checkpoint: str, available_now: bool = True, name: str | None = None, partition_by=()
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits, optionally in ``partition_by`` folders."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output)


def hub_daily_counts_stream(sightings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Running distinct devices per (id, date_id): stateful dedup of (hub, day, device), then a count."""
    days = sightings.select("id", "tdid", F.explode(visit_days("sentTime", tz)).alias("date_id"))
    distinct = days.dropDuplicates(["id", "date_id", "tdid"])
    return distinct.groupBy("id", "date_id").agg(F.count(F.lit(1)).alias("devices"))


def _write_changes(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(output)
        )

    return write


#: Schema of the hub activity changelog.
HUB_CHANGES_SCHEMA = "id int, date_id date, devices bigint, batch_id bigint"


def start_changelog(counts: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch's updated counts into its own ``batch_id`` partition.

    The output folder is created up front (empty), so it can be read before the
    first batch has written anything.
    """
    spark = counts.sparkSession
    empty = spark.createDataFrame([], counts.schema).withColumn("batch_id", F.lit(None).cast("bigint"))
    empty.write.mode("append").partitionBy("batch_id").parquet(output)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_write_changes(output))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_counts(changes: DataFrame, keys=("id", "date_id"), value: str = "devices") -> DataFrame:
    """Current value per key of a changelog: the value written by the latest batch.

    The changelog grows by the keys each batch changed; a periodic batch job can
    write this result to a new folder and let readers switch to it, which
    compacts the log without touching the running stream.
    """
    return changes.groupBy(*keys).agg(F.max_by(value, "batch_id").cast("bigint").alias(value))


def start_travel_fact_stream(
    spark: SparkSession,
    sightings_path: str,
    cohort: DataFrame,
    output: str,
    checkpoint: str,
    travel_type: int,
    tz: str = "UTC",
    available_now: bool = False,
    max_files_per_trigger: int | None = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Start a travel fact stream over sighting files arriving in ``sightings_path``.

    ``cohort`` is a fixed (tdid, scenery_id) table. Progress and state live in
    ``checkpoint``; restarting with the same folder resumes without losing or
    repeating rows. By default the query keeps running, one micro-batch a minute.
    """
    sightings = read_stream(spark, sightings_path, max_files_per_trigger)
    facts = travel_facts_stream(sightings, cohort, travel_type, tz)
    return start_append(facts, output, checkpoint, available_now=available_now, partition_by=("month_id",))


def visit_dedupe_stream_df(visits: DataFrame) -> DataFrame:
    """Distinct visits of a stream; NULL dates compare equal."""
    return visits.select("scenery_id", "tdid", "date_id").dropDuplicates(["scenery_id", "tdid", "date_id"])


def _run_facts(spark: SparkSession, folder: str, source: str, travel_type: int, tz: str) -> DataFrame:
    work = new_work_dir(spark, f"{source}-facts-stream")
    cohort = cohort_pairs(table(spark, folder, COHORT_LINES))
    facts = travel_facts_stream(table_stream(spark, folder, source), cohort, travel_type, tz)
    with session_conf(spark, FAN_OUT_CONF):
        start_append(facts, f"{work}/facts", f"{work}/checkpoint", partition_by=("month_id",)).awaitTermination()
    return spark.read.schema(facts.schema).parquet(f"{work}/facts").select(*travel.TRAVEL_FACT_COLUMNS)


def airport_visits_stream(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Airport facts maintained from streamed sighting files; returns the output folder's rows."""
    return _run_facts(spark, folder, AIRPORT_SIGHTINGS, travel.AIRPORT, tz)


def train_visits_stream(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Railway facts maintained from streamed station sighting files."""
    return _run_facts(spark, folder, STATION_SIGHTINGS, travel.RAILWAY, tz)


def hub_daily_devices_stream(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """Running distinct devices per airport and day; returns the current counts."""
    work = new_work_dir(spark, "hub-daily-stream")
    counts = hub_daily_counts_stream(table_stream(spark, folder, AIRPORT_SIGHTINGS), tz)
    start_changelog(counts, f"{work}/changes", f"{work}/checkpoint").awaitTermination()
    return latest_counts(spark.read.schema(HUB_CHANGES_SCHEMA).parquet(f"{work}/changes"))


def visit_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct visits written once each from streamed visit files; returns the output folder's rows."""
    work = new_work_dir(spark, "visit-dedupe-stream")
    distinct = visit_dedupe_stream_df(table_stream(spark, folder, SCENIC_VISITS))
    start_append(distinct, f"{work}/visits", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/visits")
