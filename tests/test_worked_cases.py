"""Small hand-worked inputs with their expected results, one rule at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.errors.exceptions.base import PySparkException

from tests.helpers import normalise
from wayfarer.functions.calendar import filter_month, instant_day
from wayfarer.operators import hotels, residency, travel
from wayfarer.sources.cohort import parse_cohort
from wayfarer.sources.fact_lines import split_rejects

RES_SCHEMA = "tdid string, city string, times string"
SIGHTING_SCHEMA = (
    "tdid string, sentTime array<bigint>, id int, poiid string, name string, address string, "
    "lng double, lat double, province string, city string, district string"
)
HOTEL_SCHEMA = (
    "tdid string, sentTime array<bigint>, poiid string, name string, address string, brand string, "
    "price string, province string, city string, district string, type_small string"
)
DAY = 86_400_000
JAN1 = 1704067200000  # 2024-01-01T00:00:00Z


@pytest.fixture
def ties(spark):
    """Device t1 has A, B and C, device t2 has A and B, all at times 2."""
    rows = [("t1", "A", "2"), ("t1", "B", "2"), ("t1", "C", "2"), ("t2", "A", "2"), ("t2", "B", "2")]
    return spark.createDataFrame(rows, RES_SCHEMA)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ties_histograms(ties):
    assert rows(residency.city_count_histogram(ties)) == [(2, 1), (3, 1)]
    assert rows(residency.city_devices(ties)) == [("A", 2), ("B", 2), ("C", 1)]
    assert rows(residency.times_histogram(ties)) == [(2, 2)]
    assert rows(residency.tied_device_count(ties)) == [(2,)]
    assert rows(residency.shared_city_devices(ties)) == [(2,)]


def test_top_city_compares_times_as_numbers(spark):
    df = spark.createDataFrame([("t1", "Nine", "9"), ("t1", "Ten", "10"), ("t2", "Seven", "07"), ("t2", "Six", "6")], RES_SCHEMA)
    assert rows(residency.top_cities(df)) == [("t1", 10, "Ten"), ("t2", 7, "Seven")]


def test_non_numeric_times_fails(spark):
    df = spark.createDataFrame([("t1", "A", "x2")], RES_SCHEMA)
    with pytest.raises(Exception, match="not an integer"):
        residency.top_cities(df).collect()


def brand_entries(spark, rows=((1, "Sun Inn", "MID"), (2, "Sun", "BUDGET"))):
    return spark.createDataFrame(list(rows), "priority long, brand string, tier string")


@pytest.mark.parametrize(
    "brand, type_small, out_brand, out_type",
    [
        ("Sun Inn West", "hotel;BUDGET", "Sun Inn", "MID"),
        ("Sunrise", "MID", "Sun", "BUDGET"),
        ("Moon", "MID", "", "MID"),
        (None, "MID", "", "MID"),
        ("", "MID", "", "MID"),
        ("Sun Inn West", "LUXURY", "Sun Inn West", "LUXURY"),
        ("Sun Inn West", None, "Sun Inn West", None),
    ],
)
def test_brand_rule(spark, brand, type_small, out_brand, out_type):
    df = spark.createDataFrame([("P1", brand, type_small)], "poiid string, brand string, type_small string")
    got = hotels.with_normalized_brand(df, brand_entries(spark)).select("norm_brand", "norm_type").collect()[0]
    assert tuple(got) == (out_brand, out_type)


def test_large_dictionary(spark):
    entries = spark.range(50_000).selectExpr("id + 1 AS priority", "concat('Inn ', id, '.') AS brand", "'MID' AS tier")
    texts = [("Inn 49999.", "Inn 49999."), ("old Inn 7. and Inn 3. West", "Inn 3."), ("Inn 50000.", ""), ("Inn 12", "")]
    df = spark.createDataFrame([(text, "MID", expected) for text, expected in texts], "brand string, type_small string, expected string")
    assert all(r.norm_brand == r.expected for r in hotels.with_normalized_brand(df, entries).collect())
    assert hotels.with_normalized_brand(df, entries.limit(0)).where("norm_brand = brand AND norm_type = 'MID'").count() == 4


def test_empty_dictionary_entry_never_matches(spark):
    brands = brand_entries(spark, [(1, "", "MID"), (2, "Sun", "MID")])
    df = spark.createDataFrame([("P1", "Moonlight", "x;MID")], "poiid string, brand string, type_small string")
    assert tuple(hotels.with_normalized_brand(df, brands).select("norm_brand", "norm_type").first()) == ("", "x;MID")


def test_month_filter_keeps_both_ends(spark):
    days = [dt.date(2016, 1, 31), dt.date(2016, 2, 1), dt.date(2016, 2, 29), dt.date(2016, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "date_id date")
    assert [r[0] for r in filter_month(df, 201602).orderBy("date_id").collect()] == [dt.date(2016, 2, 1), dt.date(2016, 2, 29)]


def test_instant_day_in_zones(spark):
    df = spark.createDataFrame([(1488297600000,)], "ms long")
    got = df.select(instant_day("ms"), instant_day("ms", "Asia/Shanghai")).first()
    assert tuple(got) == (dt.date(2017, 2, 28), dt.date(2017, 3, 1))


def test_visit_days_dedupe_and_skip_empty(spark):
    data = [("a", [JAN1, JAN1 + 1000, None]), ("b", []), ("c", None)]
    df = spark.createDataFrame(data, "tdid string, sentTime array<bigint>")
    assert rows(travel.explode_visit_days(df, ["tdid"])) == [("a", dt.date(2024, 1, 1))]


def _sighting(tdid, instants, poiid, hub=1):
    return (tdid, instants, hub, poiid, "Hub", "Addr, 1", 100.0, 30.0, "P", "C", "D")


def test_airport_facts_fan_out_by_attraction_and_day(spark):
    sightings = spark.createDataFrame([_sighting("d1", [JAN1, JAN1 + DAY, JAN1 + 2 * DAY], "B01")] * 2, SIGHTING_SCHEMA)
    cohort = spark.createDataFrame([("d1", 7), ("d1", 8), ("d1", 8), ("d2", 9)], "tdid string, scenery_id int")
    facts = travel.airport_visits(sightings, cohort)
    assert facts.count() == 6
    assert facts.columns == list(travel.TRAVEL_FACT_COLUMNS)
    assert {r.month_id for r in facts.collect()} == {202401}


def test_empty_poi_kept_for_airports_dropped_for_stations(spark):
    sightings = spark.createDataFrame(
        [_sighting("d1", [JAN1], ""), _sighting("d1", [JAN1], None, hub=2), _sighting("d1", [JAN1], "B02", hub=3)],
        SIGHTING_SCHEMA,
    )
    cohort = spark.createDataFrame([("d1", 7)], "tdid string, scenery_id int")
    assert sorted(r.id for r in travel.airport_visits(sightings, cohort).collect()) == [1, 2, 3]
    assert [r.id for r in travel.train_visits(sightings, cohort).collect()] == [3]


def test_hotel_stays_drop_missing_coordinates_and_keep_null_text(spark):
    sightings = spark.createDataFrame(
        [
            ("d1", [JAN1], "H1", "nullable inn", None, "Sun Inn West", None, "P", "C", None, "a;BUDGET"),
            ("d1", [JAN1], "H2", "Lost Hotel", None, "Moon", "10", "P", "C", "D", "a;MID"),
        ],
        HOTEL_SCHEMA,
    )
    cohort = spark.createDataFrame([("d1", 7)], "tdid string, scenery_id int")
    coords = spark.createDataFrame([("H1", 120.0, 31.0)], "poiid string, lng double, lat double")
    got = hotels.hotel_stays(sightings, cohort, coords, brand_entries(spark)).collect()
    assert len(got) == 1
    row = got[0]
    assert (row.poiid, row.name, row.brand, row.type_name, row.price, row.district) == ("H1", "nullable inn", "Sun Inn", "MID", "", "")


def test_pick_hotel_star_classes(spark):
    five, four = "五星级宾馆", "四星级宾馆"
    sightings = spark.createDataFrame(
        [
            ("d1", [JAN1 + 10], "H1", "n", None, f"A{five}", "1", "P", "C", "D", "x"),
            ("d1", [JAN1 + 20], "H2", "n", None, f"B{four}", "1", "P", "C", "D", "x"),
            ("d1", [JAN1 + 30], "H3", "n", None, f"C{five}", "1", "P", "C", "D", "x"),
            ("d2", [JAN1 + 50], "H4", "n", None, "Plain", "1", "P", "C", "D", "x"),
            ("d2", [JAN1 + 40, JAN1 + 60], "H5", "n", None, "Other", "1", "P", "C", "D", "x"),
        ],
        HOTEL_SCHEMA,
    )
    got = {r.tdid: r.poiid for r in hotels.pick_hotel(sightings, brand_entries(spark)).collect()}
    assert got == {"d1": "H3", "d2": "H5"}


def test_cohort_parsing_trims_and_fails_on_bad_id(spark):
    # Made-up cohort lines with tabs, a third field and an empty line.
    lines = spark.createDataFrame([(" d1\t|\t7 ",), ("d2|8|202403",), ("",)], "line string")
    assert rows(parse_cohort(lines)) == [("d1", 7), ("d2", 8)]
    bad = spark.createDataFrame([("d1|x7",)], "line string")
    with pytest.raises(Exception, match="attraction id"):
        parse_cohort(bad).collect()
    missing = spark.createDataFrame([("d1",)], "line string")
    with pytest.raises(Exception, match="attraction id"):
        parse_cohort(missing).collect()


def test_fact_line_rejects_name_the_first_failure(spark):
    good = "d1,1001,0,202401,3,B0A,Hub,Addr,30.5,120.25,P,C,D,2024-01-02"
    lines = [
        good,
        good + ",",
        "d1,10x1,0,202401,3,B0A,Hub,Addr,30.5,120.25,P,C,D,2024-01-02",
        "d1,1001,0,202401,3,B0A," + "n" * 300 + ",Addr,30.5,120.25,P,C,D,2024-01-02",
        "d1,1001,0,202401,3,B0A,Hub,Addr,null,120.25,P,C,D,2024-01-02",
        "d1,1001,0,202401,3,,Hub,,,,P,C,D,",
        "",
    ]
    loaded, rejected = split_rejects(spark.createDataFrame([(x,) for x in lines], "line string"))
    reasons = {r.line: r.reason for r in rejected.collect()}
    assert len(reasons) == 4
    assert "15" in reasons[good + ","]
    assert "scenery_id" in reasons[lines[2]]
    assert "name" in reasons[lines[3]]
    assert "lat" in reasons[lines[4]]
    got = sorted(loaded.collect(), key=lambda r: r.poiid or "")
    assert [r.poiid for r in got] == [None, "B0A"]
    assert got[1].date_id == dt.date(2024, 1, 2) and got[1].lat == 30.5
    assert got[0].lat is None and got[0].date_id is None


def test_errors_are_spark_errors(spark):
    with pytest.raises(PySparkException):
        parse_cohort(spark.createDataFrame([("d1|",)], "line string")).collect()


def test_concat_by_key_keeps_repeats_and_empty(spark):
    df = spark.createDataFrame([("t1", "B", "1"), ("t1", "A", "1"), ("t1", "B", "2"), ("t2", None, "1")], RES_SCHEMA)
    assert rows(residency.concat_by_key(df)) == [("t1", "A,B,B"), ("t2", "")]


def test_city_ranking_order(spark):
    df = spark.createDataFrame(
        [("t1", "B", "1"), ("t2", "B", "1"), ("t1", "A", "1"), ("t2", "A", "1"), ("t3", "C", "1"), ("t3", None, "1")], RES_SCHEMA
    )
    assert [tuple(r) for r in residency.city_ranking(df).collect()] == [("A", 2), ("B", 2), ("C", 1), (None, 1)]
    assert [tuple(r) for r in residency.times_histogram(df).collect()] == [(1, 3)]


def test_instant_day_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1488297600000,)], "ms long")
        got = df.select(instant_day("ms"), instant_day("ms", "Asia/Shanghai"), F.lit(1)).first()
        assert (got[0], got[1]) == (dt.date(2017, 2, 28), dt.date(2017, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_pick_by_star_class_with_caller_positions(spark):
    five, four = "五星级宾馆", "四星级宾馆"
    rows_in = [
        ("g1", 1, f"A{five}"), ("g1", 2, f"B{four}"), ("g1", 3, f"C{five}"),
        ("g2", 1, "Plain"), ("g2", 2, "Other"),
        ("g3", 1, None),
    ]
    df = spark.createDataFrame(rows_in, "grp string, pos int, brand string")
    got = {r.grp: r.brand for r in hotels.pick_by_star_class(df, ["grp"], ["pos"]).collect()}
    assert got == {"g1": f"C{five}", "g2": "Plain", "g3": None}


def test_exact_mode_of_estimates(spark, ties):
    assert rows(residency.approx_combination_devices(ties, rsd=None)) == [("A,B", 2, 1), ("A,B,C", 2, 1)]
    assert rows(residency.approx_cities_by_times(ties, rsd=None)) == [("A,B,C", 2, 2)]
    assert rows(residency.device_count(ties, rsd=None)) == [(2,)]


def test_rank_orders(spark):
    df = spark.createDataFrame(
        [("t1", "B", "1"), ("t2", "B", "1"), ("t3", "A", "2"), ("t3", "C", "1"), ("t4", "C", "3")], RES_SCHEMA
    )
    assert [tuple(r) for r in residency.top_city_ranking(df).collect()] == [("B", 2), ("A", 1), ("C", 1)]
    assert [tuple(r) for r in residency.times_histogram(df).collect()] == [(1, 3), (2, 1), (3, 1)]


def test_calendar_and_combination_keys(spark):
    from wayfarer.functions.calendar import with_calendar_keys
    from wayfarer.functions.text import with_combination_key

    df = spark.createDataFrame([(1488297600000, ["b", "a", "c"])], "ms long, cities array<string>")
    out = with_combination_key(with_calendar_keys(df, "ms", "Asia/Shanghai"), "cities").first()
    assert (out.date_id, out.month_id, out.combination) == (dt.date(2017, 3, 1), 201703, "a,b,c")


def test_skew_join_equals_plain_join(spark):
    from wayfarer.operators.joins import hot_keys, skew_join

    # One made-up device holds most of the rows on the large side.
    big = spark.createDataFrame([("hot", i % 7, f"r{i}") for i in range(300)] + [(f"d{i}", i, "x") for i in range(50)], "tdid string, day int, v string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("d3", 9), ("d3", 9), ("zz", 4)], "tdid string, scenery_id int")
    assert [r.tdid for r in hot_keys(big, ["tdid"], 0.1).collect()] == ["hot"]
    plain = big.join(small, "tdid")
    salted = skew_join(big, small, ["tdid"], hot_fraction=0.1, buckets=4)
    assert rows(salted.select(*plain.columns)) == rows(plain)
    assert salted.columns == plain.columns


def test_facts_with_salted_joins(spark, data_root):
    import os

    from wayfarer.sources.cohort import cohort_pairs

    folder = os.path.join(data_root, "sf0.01")
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    cohort = cohort_pairs(read("cohort_lines"))
    plain = travel.airport_visits(read("airport_sightings"), cohort)
    salted = travel.airport_visits(read("airport_sightings"), cohort, hot_fraction=0.001)
    assert normalise(salted.collect()) == normalise(plain.collect())
    brands = read("brand_entries")
    args = (read("hotel_sightings"), cohort, read("poi_points"), brands)
    assert normalise(hotels.hotel_stays(*args, hot_fraction=0.01).collect()) == normalise(hotels.hotel_stays(*args).collect())


def test_fact_line_overflow_and_long_text(spark):
    base = ["d1", "1001", "0", "202401", "3", "B0A", "Hub", "Addr", "30.5", "120.25", "P", "C", "D", "2024-01-02"]

    def line(**changes):
        fields = list(base)
        for index, value in changes.items():
            fields[int(index[1:])] = value
        return ",".join(fields)

    lines = [line(f1="99999999999"), line(f7="a" * 256), line(f7="a" * 257), line(f13="2024-02-30"), line(f8="1e3")]
    loaded, rejected = split_rejects(spark.createDataFrame([(x,) for x in lines], "line string"))
    reasons = {r.line: r.reason for r in rejected.collect()}
    assert set(reasons) == {lines[0], lines[2], lines[3]}
    assert "scenery_id" in reasons[lines[0]] and "address" in reasons[lines[2]] and "date_id" in reasons[lines[3]]
    assert sorted(r.lat for r in loaded.collect()) == [30.5, 1000.0]
