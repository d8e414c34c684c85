"""Warehouse loading jobs: monthly travel loads, fact-file loads and the command entry point.

A monthly load builds the month's attraction cohort from the warehouse's
visits (the date range is pushed into the warehouse query or Parquet scan),
derives airport or railway facts for it and appends them to one fact table
shared by both modes. A file load appends the lines of delimited fact files
that fit the table and reports the rest. Errors propagate and fail the run.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import travel, visits
from wayfarer.plans.tables import (
    AIRPORT_SIGHTINGS,
    COHORT_LINES,
    COHORT_PAIRS_SQL,
    DEFAULT_MONTH,
    LOAD_LINES,
    MARCH_COHORT_SQL,
    SCENIC_VISITS,
    STATION_SIGHTINGS,
    table,
)
from wayfarer.plans import travel as travel_plans
from wayfarer.plans.travel import AIRPORT_VISITS_SQL, TRAIN_VISITS_SQL
from wayfarer.schemas import TRAVEL_FACT_SCHEMA
from wayfarer.session import new_work_dir
from wayfarer.sources.cohort import cohort_quality_report as quality_report
from wayfarer.sources.cohort import parse_cohort
from wayfarer.functions.text import DECIMAL_TEXT
from wayfarer.sources.fact_lines import FACT_FIELDS, MAX_TEXT_LENGTH, fact_lines, loaded_facts, parse_fact_lines, rejected_lines
from wayfarer.sources.files import scan_lines
from wayfarer.sources.published import PublishedTable, WarehouseTable
from wayfarer.sources.reports import parse_combo_report
from wayfarer.sources.warehouse import JdbcTarget, append_jdbc, append_parquet, read_month_visits, scan_month_jdbc
from wayfarer.sources.writers import replace_output, write_delimited

AIRPORT_MODE, RAILWAY_MODE, FILE_MODE, PUBLISH_MODE = 0, 1, 2, 3
FACT_COLUMN_NAMES = tuple(name for name, _ in FACT_FIELDS)

MONTHLY_AIRPORT_LOAD_SQL = AIRPORT_VISITS_SQL.replace(COHORT_PAIRS_SQL, MARCH_COHORT_SQL)
MONTHLY_TRAIN_LOAD_SQL = TRAIN_VISITS_SQL.replace(COHORT_PAIRS_SQL, MARCH_COHORT_SQL)
_FITS = " AND ".join(f"coalesce(length({name}), 0) <= {MAX_TEXT_LENGTH}" for name, kind in FACT_FIELDS if kind == "string")
#: Airport and railway facts together, but for those with over-long text.
TRAVEL_FACT_FILE_ROUND_TRIP_SQL = f"SELECT * FROM (({AIRPORT_VISITS_SQL}) UNION ALL ({TRAIN_VISITS_SQL})) WHERE {_FITS}"
#: Both monthly loads together, on days in UTC+8.
MONTHLY_TRAVEL_PUBLISH_SQL = f"({MONTHLY_AIRPORT_LOAD_SQL}) UNION ALL ({MONTHLY_TRAIN_LOAD_SQL})".replace("epoch_ms(t)", "epoch_ms(t + 28800000)")

_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
PARSE_COHORT_LINES_SQL = rf"""
SELECT regexp_replace(string_split(line, '|')[1], {_TRIM}, '', 'g') AS tdid,
       CAST(regexp_replace(string_split(line, '|')[2], {_TRIM}, '', 'g') AS INTEGER) AS scenery_id
FROM cohort_lines WHERE length(line) > 0
"""
COHORT_QUALITY_REPORT_SQL = rf"""
SELECT CAST(count(*) AS BIGINT) AS total_lines,
  CAST(count(*) FILTER (WHERE length(line) = 0) AS BIGINT) AS empty_lines,
  CAST(count(*) FILTER (WHERE length(line) > 0 AND len(string_split(line, '|')) > 2) AS BIGINT) AS extra_field_lines,
  CAST(count(*) FILTER (WHERE length(line) > 0 AND (
    string_split(line, '|')[1] <> regexp_replace(string_split(line, '|')[1], {_TRIM}, '', 'g')
    OR coalesce(string_split(line, '|')[2] <> regexp_replace(string_split(line, '|')[2], {_TRIM}, '', 'g'), false)
  )) AS BIGINT) AS padded_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM ({COHORT_PAIRS_SQL})) AS distinct_pairs
FROM cohort_lines
"""
RANK_COMBO_REPORT_SQL = """
WITH t AS (SELECT string_split(line, ',') AS tok FROM report_lines WHERE length(line) > 0),
p AS (SELECT tok, list_position(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?[0-9]+')), true) AS i FROM t)
SELECT array_to_string(tok[1:i - 1], ',') AS cities, CAST(tok[i] AS INTEGER) AS times, CAST(tok[i + 1] AS INTEGER) AS tdid_cnt
FROM p
"""


#: The end of a text in the library's patterns, which a full match does not need.
_END = r"\z"


def _fact_checks_sql() -> tuple[str, str]:
    """(typed columns, reason CASE) over ``f``, the split fields of a non-empty line."""
    from wayfarer.sources.fact_lines import FACT_FIELDS, MAX_TEXT_LENGTH

    cols, whens = [], ["WHEN len(f) <> 14 THEN 'expected 14 fields, found ' || len(f)"]
    for i, (name, kind) in enumerate(FACT_FIELDS, start=1):
        v = f"f[{i}]"
        present = f"length({v}) > 0"
        if kind == "int":
            bad = f"NOT (regexp_full_match({v}, '[+-]?[0-9]+') AND TRY_CAST({v} AS INTEGER) IS NOT NULL)"
            why = f"{name} is not an integer"
            typed = f"CAST(nullif({v}, '') AS INTEGER)"
        elif kind == "double":
            bad = f"NOT (regexp_full_match({v}, '{DECIMAL_TEXT.removeprefix("^").removesuffix(_END)}') AND TRY_CAST({v} AS DOUBLE) IS NOT NULL)"
            why = f"{name} is not a decimal number"
            typed = f"CAST(nullif({v}, '') AS DOUBLE)"
        elif kind == "date":
            bad = f"NOT (regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({v} AS DATE) IS NOT NULL)"
            why = f"{name} is not a yyyy-MM-dd date"
            typed = f"CAST(nullif({v}, '') AS DATE)"
        else:
            bad = f"length({v}) > {MAX_TEXT_LENGTH}"
            why = f"{name} is longer than {MAX_TEXT_LENGTH} characters"
            typed = f"nullif({v}, '')"
        whens.append(f"WHEN {present} AND {bad} THEN '{why}'")
        cols.append(f"{typed} AS {name}")
    return ", ".join(cols), "CASE " + " ".join(whens) + " END"


_FACT_COLUMNS, _FACT_REASON = _fact_checks_sql()
_CHECKED_LINES = f"""
SELECT line, f, {_FACT_REASON} AS reason
FROM (SELECT line, string_split(line, ',') AS f FROM load_lines WHERE length(line) > 0)
"""
#: Lines of the fact files that fit the fact table, typed.
TRAVEL_FACT_FILE_LOAD_SQL = f"SELECT {_FACT_COLUMNS} FROM ({_CHECKED_LINES}) WHERE reason IS NULL"
#: Lines of the fact files that do not fit, with the first failed test.
FACT_LINE_REJECTS_SQL = f"SELECT line, reason FROM ({_CHECKED_LINES}) WHERE reason IS NOT NULL"


#: Lines of the fact files by outcome: 'loaded' or the reason they were rejected.
FACT_FILE_LOAD_SUMMARY_SQL = f"""
SELECT coalesce(reason, 'loaded') AS outcome, CAST(count(*) AS BIGINT) AS lines
FROM ({_CHECKED_LINES}) GROUP BY 1
"""


def parse_cohort_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (tdid, scenery_id) pairs of the cohort export, one per non-empty line."""
    return parse_cohort(table(spark, folder, COHORT_LINES))


def cohort_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts showing how clean the cohort export is."""
    return quality_report(table(spark, folder, COHORT_LINES))


def rank_combo_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed combination report lines, largest device count first."""
    parsed = parse_combo_report(table(spark, folder, "report_lines"))
    return parsed.orderBy(parsed.tdid_cnt.desc(), "cities", "times")


def run_rank_combo_report(spark: SparkSession, lines: DataFrame, output: str, as_text: bool = False) -> DataFrame:
    """Write the ranked report as Parquet, or as colon-separated text with ``as_text``."""
    ranked = parse_combo_report(lines)
    ranked = ranked.orderBy(ranked.tdid_cnt.desc(), "cities", "times")
    if as_text:
        write_delimited(ranked, output, sep=":", quote=False)
    else:
        replace_output(ranked, output)
    return ranked


def travel_fact_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the fact files that load into the fact table."""
    return loaded_facts(parse_fact_lines(table(spark, folder, LOAD_LINES)))


def fact_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the fact files that do not fit the fact table, with the reason."""
    return rejected_lines(parse_fact_lines(table(spark, folder, LOAD_LINES)))


def fact_file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality report of a fact-file load: non-empty lines per outcome ('loaded' or the rejection reason)."""
    parsed = parse_fact_lines(table(spark, folder, LOAD_LINES))
    return parsed.groupBy(F.coalesce("reason", F.lit("loaded")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def monthly_travel_load(visits_table: DataFrame, sightings: DataFrame, month: int, travel_type: int, tz: str = "UTC") -> DataFrame:
    """The facts a monthly load appends: the month's cohort joined to all of the mode's sightings."""
    cohort = visits.monthly_cohort(read_month_visits(visits_table, month), month)
    if travel_type == travel.AIRPORT:
        return travel.airport_visits(sightings, cohort, tz)
    return travel.train_visits(sightings, cohort, tz)


def monthly_airport_load(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The airport facts a monthly load appends for the ``yyyyMM`` month's cohort."""
    return monthly_travel_load(table(spark, folder, SCENIC_VISITS), table(spark, folder, AIRPORT_SIGHTINGS), month, travel.AIRPORT)


def monthly_train_load(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The railway facts a monthly load appends for the ``yyyyMM`` month's cohort."""
    return monthly_travel_load(table(spark, folder, SCENIC_VISITS), table(spark, folder, STATION_SIGHTINGS), month, travel.RAILWAY)


def load_fact_files(spark: SparkSession, path: str, facts: PublishedTable | WarehouseTable, rejects_path: str | None = None) -> None:
    """Append the facts of escaped text files to the fact table, all of them or none; lines that do not fit go to ``rejects_path`` with the reason."""
    parsed = parse_fact_lines(scan_lines(spark, path), escaped=True)
    # Read and parsed once for the two outputs. The rows are kept on disk, where they take no memory from tasks, and without the lines that load.
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist(StorageLevel.DISK_ONLY)
    try:
        if rejects_path:
            rejected_lines(parsed).write.parquet(rejects_path)
        facts.append(loaded_facts(parsed))
    finally:
        parsed.unpersist()


def travel_fact_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airport and railway facts to text files, load these files into a fact table and return its rows."""
    work = new_work_dir(spark, "fact-files")
    facts = travel_plans.airport_visits(spark, folder).unionByName(travel_plans.train_visits(spark, folder))
    fact_lines(facts).write.text(f"{work}/files")
    fact_table = PublishedTable(f"{work}/travel_fact", TRAVEL_FACT_SCHEMA)
    load_fact_files(spark, f"{work}/files", fact_table, f"{work}/rejects")
    return fact_table.read(spark)


def publish_month(visits_table: DataFrame, airports: DataFrame, stations: DataFrame, month: int, tz: str, facts: PublishedTable | WarehouseTable) -> None:
    """Append a month's airport and railway facts, on the days of the time zone ``tz``, to the fact table: all of them or none."""
    both = [monthly_travel_load(visits_table, rows, month, kind, tz) for rows, kind in ((airports, travel.AIRPORT), (stations, travel.RAILWAY))]
    facts.append(both[0].unionByName(both[1]))


def monthly_travel_publish(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH, tz: str = "+08:00") -> DataFrame:
    """Publish a month's airport and railway facts together to a new fact table and return its rows."""
    fact_table = PublishedTable(f"{new_work_dir(spark, 'travel-publish')}/travel_fact", TRAVEL_FACT_SCHEMA)
    publish_month(*(table(spark, folder, name) for name in (SCENIC_VISITS, AIRPORT_SIGHTINGS, STATION_SIGHTINGS)), month, tz, fact_table)
    return fact_table.read(spark)


def catch_up(facts: DataFrame, fact_table: PublishedTable) -> DataFrame:
    """Append each distinct fact that ``fact_table`` lacks, all of them or none, and return them.

    Facts are equal if all columns are; NULLs and NaNs equal themselves. So a run may be repeated, and deliveries may
    overlap. Only the months that ``facts`` has are read from the table.
    """
    months = [row.month_id for row in facts.select("month_id").distinct().collect()]
    held = fact_table.read(facts.sparkSession).where(F.col("month_id").isin(months))
    return fact_table.append(facts.select(*FACT_COLUMN_NAMES).subtract(held))


@dataclass
class FactSink:
    """Where a load appends: a warehouse table over JDBC, or a Parquet fact folder.

    The Parquet folder is partitioned by ``month_id`` by default, so monthly
    reads of the fact table prune to their month.
    """

    jdbc: JdbcTarget | None = None
    path: str | None = None
    partition_by: tuple[str, ...] = ("month_id",)

    def append(self, df: DataFrame) -> None:
        if self.jdbc is not None:
            append_jdbc(df, self.jdbc)
        elif self.path is not None:
            append_parquet(df, self.path, self.partition_by)
        else:
            raise ValueError("a fact sink needs a JDBC target or a path")

    def read(self, spark: SparkSession) -> DataFrame:
        """The Parquet fact folder's rows, in fact-column order."""
        return spark.read.schema(TRAVEL_FACT_SCHEMA).parquet(self.path).select(*FACT_COLUMN_NAMES)


@dataclass
class TaskInputs:
    """Inputs of the command: the visits table and the sighting and fact-file tables."""

    visits: DataFrame
    airports: DataFrame
    stations: DataFrame
    fact_lines: DataFrame


def run_travel_task(
    inputs: TaskInputs, mode: int, month: int, sink: FactSink, rejects_path: str | None = None, tz: str = "UTC"
) -> DataFrame:
    """Run one mode of the command: 0 airport load, 1 railway load, 2 file-only load.

    Returns the rows appended. In file mode the rejected lines are written to
    ``rejects_path`` (delimited text) when given.
    """
    if mode == AIRPORT_MODE:
        facts = monthly_travel_load(inputs.visits, inputs.airports, month, travel.AIRPORT, tz)
    elif mode == RAILWAY_MODE:
        facts = monthly_travel_load(inputs.visits, inputs.stations, month, travel.RAILWAY, tz)
    elif mode == FILE_MODE:
        # Parsed once and kept (spilling to disk if needed) for the two outputs.
        parsed = parse_fact_lines(inputs.fact_lines).persist()
        try:
            facts = loaded_facts(parsed)
            if rejects_path:
                write_delimited(rejected_lines(parsed), rejects_path, sep="\t", mode="overwrite")
            sink.append(facts)
        finally:
            parsed.unpersist()
        return facts
    else:
        raise ValueError(f"unknown mode {mode}; expected 0 (airport), 1 (railway) or 2 (files)")
    sink.append(facts)
    return facts


def travel_task(spark: SparkSession, folder: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """Run the command in all three modes against one shared fact folder and return the folder's rows."""
    work = new_work_dir(spark, "travel-task")
    sink = FactSink(path=f"{work}/travel_fact")
    inputs = TaskInputs(
        visits=table(spark, folder, SCENIC_VISITS),
        airports=table(spark, folder, AIRPORT_SIGHTINGS),
        stations=table(spark, folder, STATION_SIGHTINGS),
        fact_lines=table(spark, folder, LOAD_LINES),
    )
    for mode in (AIRPORT_MODE, RAILWAY_MODE, FILE_MODE):
        run_travel_task(inputs, mode, month, sink, rejects_path=f"{work}/rejects")
    return sink.read(spark)


def jdbc_properties(settings: list[str]) -> dict[str, str]:
    """``NAME=VALUE`` settings as a dictionary; a value may contain ``=`` itself."""
    wrong = [s.partition("=")[0] for s in settings if "=" not in s]
    if wrong:
        raise ValueError(f"connection properties must have the form NAME=VALUE: {', '.join(wrong)}")
    return dict(s.split("=", 1) for s in settings)


def main(argv: list[str] | None = None) -> int:
    """``python -m wayfarer.plans.loading --mode 0 --month 202403 --tables DIR --fact-path OUT``."""
    parser = argparse.ArgumentParser(description="Monthly travel load or fact-file load.")
    parser.add_argument("--mode", type=int, required=True, choices=[AIRPORT_MODE, RAILWAY_MODE, FILE_MODE, PUBLISH_MODE], help="0 airport facts, 1 railway facts, 2 fact files, 3 airport and railway facts in one step")
    parser.add_argument("--month", type=int, default=DEFAULT_MONTH, help="yyyyMM")
    parser.add_argument("--tables", required=True, help="folder of Parquet tables (sightings, fact lines; visits unless --jdbc-url)")
    parser.add_argument("--fact-path", help="Parquet fact folder to append to")
    parser.add_argument("--jdbc-url", help="warehouse URL; visits are read and facts appended over JDBC")
    parser.add_argument("--jdbc-property", action="append", default=[], metavar="NAME=VALUE", help="connection property such as user or driver; may be repeated")
    parser.add_argument("--tz", default="UTC", help="time zone whose days the facts use")
    parser.add_argument("--visits-table", default=SCENIC_VISITS)
    parser.add_argument("--fact-table", default="travel_fact")
    parser.add_argument("--rejects-path")
    parser.add_argument("--fact-files", help="delimited fact files (plain or gzip text) for mode 2, instead of the load_lines table")
    args = parser.parse_args(argv)

    from wayfarer.session import build_session

    spark = build_session()
    if args.jdbc_url:
        properties = jdbc_properties(args.jdbc_property)
        visits_df = scan_month_jdbc(spark, JdbcTarget(args.jdbc_url, args.visits_table, properties), args.month)
        sink = FactSink(jdbc=JdbcTarget(args.jdbc_url, args.fact_table, properties))
    else:
        visits_df = table(spark, args.tables, SCENIC_VISITS)
        sink = FactSink(path=args.fact_path)
    inputs = TaskInputs(
        visits=visits_df,
        airports=table(spark, args.tables, AIRPORT_SIGHTINGS),
        stations=table(spark, args.tables, STATION_SIGHTINGS),
        fact_lines=scan_lines(spark, args.fact_files) if args.fact_files else table(spark, args.tables, LOAD_LINES),
    )
    if args.mode == PUBLISH_MODE:
        fact_table = WarehouseTable(sink.jdbc) if sink.jdbc else PublishedTable(args.fact_path, TRAVEL_FACT_SCHEMA)
        publish_month(inputs.visits, inputs.airports, inputs.stations, args.month, args.tz, fact_table)
    else:
        run_travel_task(inputs, args.mode, args.month, sink, args.rejects_path, args.tz)
    return 0


if __name__ == "__main__":
    sys.exit(main())
