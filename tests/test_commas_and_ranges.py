"""City names with commas, fixed time offsets, integers out of range and errors no sketch can keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wayfarer.functions.calendar import instant_day
from wayfarer.functions.sketches import lg_k_for
from wayfarer.functions.text import strict_int
from wayfarer.operators import residency
from wayfarer.sources.cohort import parse_cohort

SCHEMA = "tdid string, city string, times string"


@pytest.mark.parametrize(
    "operator",
    [
        residency.top_city_distribution,
        residency.exact_combination_devices,
        residency.approx_combination_devices,
    ],
)
def test_a_comma_in_a_name_does_not_merge_sets(spark, operator):
    rows = [("a", "X,Y", "3"), ("b", "X", "3"), ("b", "Y", "3")]
    assert [tuple(r) for r in operator(spark.createDataFrame(rows, SCHEMA)).collect()] == [("X,Y", 3, 1)] * 2


def test_fixed_offset_knows_no_daylight_saving(spark):
    ms = 583774200000  # 1988-07-01 15:30 UTC, when clocks in Shanghai were an hour ahead
    day = spark.range(1).select(instant_day(F.lit(ms), "+08:00").cast("string")).first()[0]
    assert day == "1988-07-01"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integers_out_of_range_fail(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="99999999999"):
            spark.range(1).select(strict_int(F.lit("99999999999"), "times")).collect()
        with pytest.raises(Exception, match="99999999999"):
            parse_cohort(spark.createDataFrame([("a|99999999999",)], "line string")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_an_error_below_the_range_of_sketches_is_refused():
    with pytest.raises(ValueError):
        lg_k_for(1e-6)
