"""Fact files that load back unchanged, and fact tables that take a run's rows or none."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from wayfarer.plans import loading
from wayfarer.schemas import TRAVEL_FACT_SCHEMA
from wayfarer.sources.fact_lines import fact_lines, parse_fact_lines
from wayfarer.sources.published import PublishedTable

#: Made-up text that could break a delimited file.
ODD_TEXT = [None, "", ",", "\\", "\\c", "\\\\n", "\\N", "a\nb", "\r\n", "\\\n,", '"q"', "' '", " x\t", "null", "NaN", "五星,级 \u0085", "\\" * 5 + ",", "x" * 256]


def fact(text=None, lat=None, lng=None, tdid="d", month=202403):
    return (tdid, 1, 0, month, -7, text, text, text, lat, lng, text, text, text, dt.date(2024, 3, 1))


def test_facts_come_back_unchanged(spark, scratch):
    numbers = [None, math.nan, math.inf, -math.inf, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 39.90469]
    rows = [fact(text) for text in ODD_TEXT] + [fact("x", n, n) for n in numbers] + [fact("x" * 257), fact("五" * 257)]
    fact_lines(spark.createDataFrame(rows, TRAVEL_FACT_SCHEMA)).write.text(f"{scratch}/files")
    table = PublishedTable(f"{scratch}/facts", TRAVEL_FACT_SCHEMA)
    loading.load_fact_files(spark, f"{scratch}/files", table, f"{scratch}/rejects")
    assert sorted(map(repr, map(tuple, table.read(spark).collect()))) == sorted(map(repr, rows[:-2]))
    assert {r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()} == {"poiid is longer than 256 characters"}


def test_files_are_read_and_parsed_once_for_facts_and_rejects(spark, scratch):
    """Both outputs read the parsed rows that are kept, and a line is split in one place only."""
    plans = []

    class Table:
        def append(self, rows):
            assert rows.count() == 1
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())

    fact_lines(spark.createDataFrame([fact("x"), fact("x" * 257)], TRAVEL_FACT_SCHEMA)).write.text(f"{scratch}/files")
    loading.load_fact_files(spark, f"{scratch}/files", Table(), f"{scratch}/rejects")
    above, kept, below = plans[0].partition("InMemoryRelation")
    assert kept and "split(" not in above and below.count("split(value") == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    [rejected] = spark.read.parquet(f"{scratch}/rejects").collect()
    assert rejected.line.startswith("d,1,0,202403,-7,xxx")


def test_lines_that_do_not_fit_are_told_apart(spark):
    """Made-up lines: a wrong number of fields, empty fields, an empty line and a missing one."""
    lines = ["", None, ",", "," * 13, "," * 14, r"d,1,0,202403,-7,\N,,a\cb,NaN,1,p,c,d,2024-03-01"]
    table = spark.createDataFrame([(t,) for t in lines], "text string")
    for escaped, reasons in ((False, [None, "lat is not a decimal number"]), (True, ["scenery_id is not an integer", None])):
        found = {r.line: r for r in parse_fact_lines(table, "text", escaped=escaped).collect()}
        assert [found[t].reason for t in lines[2:]] == ["expected 14 fields, found 2", reasons[0], "expected 14 fields, found 15", reasons[1]]
        assert len(found) == 4 and found[lines[-1]].address == ("a,b" if escaped else r"a\cb")
        assert (found[lines[-1]].poiid, found[lines[-1]].name) == ((None, "") if escaped else (r"\N", None))


def test_integers_and_dates_end_where_the_text_ends(spark):
    line = lambda number, day: f"d,{number},0,202403,7,p,n,a,1.5,2,p,c,d,{day}"
    lines = [line("5", "2024-03-01"), line("5\n", "2024-03-01"), line("5", "2024-03-01\n")]
    found = parse_fact_lines(spark.createDataFrame([(t,) for t in lines], "line string")).collect()
    assert sorted(str(r.reason) for r in found) == ["None", "date_id is not a yyyy-MM-dd date", "scenery_id is not an integer"]


def test_a_failed_run_adds_nothing(spark, scratch):
    table = PublishedTable(f"{scratch}/facts", TRAVEL_FACT_SCHEMA)
    assert table.read(spark).count() == 0
    good = spark.createDataFrame([fact(tdid=str(i), month=202401 + i % 3) for i in range(60)], TRAVEL_FACT_SCHEMA).repartition(6)
    failing = good.withColumn("tdid", F.when(F.col("tdid") == "31", F.raise_error(F.lit("made to fail")).cast("string")).otherwise(F.col("tdid")))
    with pytest.raises(Exception, match="made to fail"):
        table.append(failing)
    assert table.read(spark).count() == 0
    table.append(good)
    with pytest.raises(Exception, match="made to fail"):
        table.append(failing)
    assert sorted(map(tuple, table.read(spark).collect()), key=str) == sorted(map(tuple, good.collect()), key=str)
    table.append(good)
    assert table.read(spark).count() == 120


def test_catching_up_adds_each_missing_fact_once(spark, scratch):
    table = PublishedTable(f"{scratch}/facts", TRAVEL_FACT_SCHEMA)
    first = [fact(None), fact(""), fact("x", math.nan), fact("x", None), fact("x", month=202404)]
    late = [*first, fact("new"), fact("new"), fact("new", math.nan, None), fact("", 1.0)]
    added = lambda rows: sorted(map(repr, map(tuple, loading.catch_up(spark.createDataFrame(rows, TRAVEL_FACT_SCHEMA), table).collect())))
    assert added(first + first) == sorted(map(repr, first))
    assert added(late) == sorted(map(repr, late[6:]))
    assert added(late) == added([]) == []
    assert table.read(spark).count() == 8


def test_facts_are_written_in_small_tasks_without_sorting(spark, scratch, monkeypatch):
    name, size = "spark.sql.maxConcurrentOutputFileWriters", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, seen, write = (spark.conf.get(name), spark.conf.get(size)), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append((int(spark.conf.get(name)), spark.conf.get(size))), write(self, path)))
    rows = spark.createDataFrame([fact(tdid=str(i), month=202401 + i % 12) for i in range(100)], TRAVEL_FACT_SCHEMA)
    loading.FactSink(path=f"{scratch}/folder").append(rows)
    PublishedTable(f"{scratch}/facts", TRAVEL_FACT_SCHEMA).append(rows)
    assert seen == [(32, "8m")] * 2 and before == (spark.conf.get(name), spark.conf.get(size))
    assert sorted(loading.FactSink(path=f"{scratch}/folder").read(spark).collect()) == sorted(rows.collect())
