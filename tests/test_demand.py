"""Bundles of attractions against plain counting, forecasts against the days they foretell, and fences near poles and date line."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from wayfarer.operators import demand, fences
from wayfarer.plans import visits as jobs

VISITS = "scenery_id int, tdid string, date_id date"
MONDAY = dt.date(2024, 1, 1)


def test_bundles(spark):
    random = np.random.default_rng(4)
    rows = [(int(s), f"d{random.integers(0, 60)}", None) for s in random.choice([2, 10, 9, 100, 7, 31], 300, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05])]
    rows += [(2, "", MONDAY), (10, "", MONDAY), (2, "once", MONDAY), (8, "once", None)]
    own = defaultdict(set)
    for scenery, tdid, _ in rows:
        own[tdid].add(scenery)
    support = defaultdict(int)
    for places in own.values():
        for size in range(1, len(places) + 1):
            for bundle in combinations(sorted(places), size):
                support[bundle] += 1
    for share, needed in ((1 / 2000, 2), (0.1, math.ceil(len(own) / 10))):
        found = {r.attractions: (r.size, r.visitors, pytest.approx(r.lift)) for r in demand.attraction_bundles(spark.createDataFrame(rows, VISITS), share).collect()}
        lift = lambda b: support[b] / len(own) / math.prod(support[i,] / len(own) for i in b)
        assert found == {",".join(map(str, b)): (len(b), n, lift(b)) for b, n in support.items() if len(b) > 1 and n >= needed}


def test_no_bundles(spark):
    for rows in ([], [(1, "a", None)], [(1, "a", None), (2, "a", None)]):
        assert demand.attraction_bundles(spark.createDataFrame(rows, VISITS)).count() == 0


def test_forecast_goes_on_with_a_weekly_rhythm(spark):
    """Attraction 1 repeats every week; 2 has a single visit; 3 is new in the days to foretell."""
    week = [0, 3, 1, 0, 2, 7, 5]
    day = lambda n: MONDAY + dt.timedelta(days=n)
    rows = [(1, f"d{i}", day(n)) for n in range(28) for i in range(week[n % 7])] * 2
    rows += [(2, "a", day(5)), (2, "a", None), (3, "a", day(28)), (1, "a", day(28)), (1, "b", day(35)), (2, "a", day(-1))]
    found = {(r.scenery_id, r.date_id): r for r in demand.forecast_visitors(spark.createDataFrame(rows, VISITS), MONDAY, 4, 7).collect()}
    assert set(found) == {(s, day(28 + n)) for s in (1, 2) for n in range(7)}
    assert [found[1, day(28 + n)].forecast for n in range(7)] == pytest.approx(week)
    assert [found[1, day(28 + n)].visitors for n in range(7)] == [1, 0, 0, 0, 0, 0, 0]
    assert sum(found[2, day(28 + n)].forecast for n in range(7)) == pytest.approx(1 / 4)


def test_forecast_is_as_good_as_the_mean(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.visitor_forecast(spark, folder).toPandas()
    daily = jobs.daily_scenery_visitors(spark, folder).toPandas()
    learned = daily[(daily.date_id >= MONDAY) & (daily.date_id < dt.date(2024, 6, 17))]
    mean = rows.scenery_id.map(learned.groupby("scenery_id").visitors.sum() / 168)
    error = lambda forecast: ((forecast - rows.visitors) ** 2).sum()
    assert len(rows) == 14 * learned.scenery_id.nunique() and rows.forecast.ge(0).all()
    assert error(rows.forecast) <= 1.05 * error(mean)


def test_places_near(spark):
    """Pairs around the date line and a pole, at just under and over the distance, and coordinates that are none."""
    degree = math.pi * 6371 / 180
    edge = 50 / degree
    centres = [("line", 0.0, 179.9), ("pole", 89.9, 10.0), ("plain", 30.0, 100.0), ("plain", 31.0, 100.0), ("none", math.nan, 1.0), ("none", None, 1.0), ("none", 91.0, 0.0)]
    near = {("line", 0.0, -179.8), ("pole", 89.8, -170.0), ("plain", 30.0 + edge - 1e-6, 100.0), ("plain", 31.2, 100.0)}
    far = [(0.0, -179.0), (89.0, -170.0), (30.0 - edge - 1e-6, 100.0), (math.nan, 1.0), (None, 1.0), (91.0, 0.0)]
    places = [p[1:] for p in near] * 2 + far
    found = fences.places_near(spark.createDataFrame(centres, "poiid string, lat double, lng double"), spark.createDataFrame(places, "lat double, lng double"), 50.0)
    assert sorted(map(tuple, found.collect())) == sorted(near)


def test_fence_lists(spark, tmp_path):
    rows = [("p", 202401, "a"), ("p", 202401, "b"), ("q/1", 202402, "a")]
    fences.write_fence_lists(spark.createDataFrame(rows, "poiid string, month_id int, tdid string"), str(tmp_path / "lists"))
    found = spark.read.text(str(tmp_path / "lists")).select("poiid", "month_id", "value")
    assert sorted(map(tuple, found.collect())) == rows
