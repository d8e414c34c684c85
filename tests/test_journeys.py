"""Journeys, arrival hubs and impossible travel on crowded made-up sightings, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from wayfarer.operators import crowds, journeys

DAY = 86_400_000
HUBS = "tdid string, sentTime array<bigint>, id int, lat double, lng double"


@pytest.fixture(scope="module")
def sightings():
    """Instants around midnights and exactly a day apart, many of them shared; one device has most of them."""
    random = np.random.default_rng(5)

    def rows(n: int, first: int) -> list[tuple]:
        out = []
        for _ in range(n):
            times = [int(d * DAY + s) for d, s in zip(random.integers(0, 9, 3), random.choice([0, 1, DAY - 1, DAY // 2], 3))]
            hub = first + int(random.integers(0, 4))
            place = [(0.0, 0.0), (0.5, 0.5), (45.0, 170.0), (45.0, -170.0), (math.nan, 1.0), (91.0, 1.0), (None, 1.0)][random.integers(0, 7)]
            out.append((str(random.choice(["hot", "hot", "a", "b", ""])), [*times, None], hub, *place))
        return out + [("a", None, first, 0.0, 0.0), ("a", [], first, 0.0, 0.0)]

    return rows(90, 1), rows(60, 3)


@pytest.fixture
def placings(spark, sightings):
    return journeys.hub_placings(*(spark.createDataFrame(rows, HUBS) for rows in sightings), "lat", "lng")


def placed(sightings, *columns: int) -> dict[str, list[tuple]]:
    """Distinct (t, columns...) of each device in order; column 0 is the kind of hub."""
    out = defaultdict(set)
    for kind, rows in enumerate(sightings):
        for tdid, times, *rest in rows:
            for t in times or []:
                if t is not None:
                    out[tdid].add((t, *((kind, *rest)[c] for c in columns)))
    return out


def test_flows(placings, sightings):
    made = defaultdict(list)
    for tdid, own in placed(sightings, 0, 1).items():
        for a, b in pairwise(sorted(own)):
            if a[1:] != b[1:] and b[0] - a[0] <= DAY:
                made[a[1:] + b[1:]].append(tdid)
    found = journeys.hub_journey_flows(placings).collect()
    assert sorted(map(tuple, found)) == sorted((*k, len(v), len(set(v))) for k, v in made.items())


def test_peak_crowds(spark):
    """Stays that go on over midnight, gaps of just two hours, and instants of many devices at once."""
    random = np.random.default_rng(8)
    steps = random.choice([0, 1, 3_600_000, 7_200_000, 7_200_001, 20_000_000], (12, 40))
    rows = [(f"d{n % 9}", int(n % 2), 7, int(t)) for n, own in enumerate(steps) for t in DAY - 7_200_000 + np.cumsum(own)]
    instants = defaultdict(set)
    for tdid, kind, _, t in rows:
        instants[kind, tdid].add(t)
    stays = defaultdict(list)
    for (kind, _), own in instants.items():
        for t in sorted(own):
            if t - 7_200_000 <= max((s[1] for s in stays[kind] if s[2] is own), default=-DAY):
                stays[kind][-1][1] = t
            else:
                stays[kind].append([t, t, own])
    expected = {}
    for kind, own in stays.items():
        for t in {s[0] for s in own} | {d * DAY for d in range(40)}:
            present = sum(s[0] <= t <= s[1] for s in own)
            if present:
                expected[kind, t // DAY] = max(expected.get((kind, t // DAY), (0, 0)), (present, -t))
    found = crowds.peak_crowds(spark.createDataFrame(rows + rows[:50], "tdid string, travel_type int, id int, t long")).collect()
    assert {(r.travel_type, (r.date_id - dt.date(1970, 1, 1)).days): (r.peak, -r.peak_at) for r in found} == expected


def test_implausible_devices(placings, sightings):
    def km(a, b):
        (p, q), (r, s) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
        return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))

    expected = {}
    for tdid, own in placed(sightings, 2, 3).items():
        valid = sorted(p for p in own if p[1] is not None and abs(p[1]) <= 90)
        far = [km(a[1:], b[1:]) for a, b in pairwise(valid) if km(a[1:], b[1:]) > max(100, 1000 * (b[0] - a[0]) / 3_600_000)]
        if far:
            expected[tdid] = (len(far), pytest.approx(max(far), rel=1e-9))
    assert {r.tdid: (r.jumps, r.max_km) for r in journeys.implausible_devices(placings).collect()} == expected


def test_arrival_hubs(spark, placings, sightings):
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=n)
    visits = [(tdid, scenery, day(n)) for tdid in ("hot", "a", "nobody") for scenery in (1, 2) for n in range(-1, 11)]
    table = spark.createDataFrame([*visits, visits[0], ("a", 1, None)], "tdid string, scenery_id int, date_id date")
    own = placed(sightings, 0, 1)

    def last(tdid, date):
        before = [(-t, kind, hub) for t, kind, hub in own.get(tdid, ()) if day(t // DAY) <= date]
        return (min(before)[1], min(before)[2], day(-min(before)[0] // DAY)) if before else (None, None, None)

    found = {tuple(r)[:3]: tuple(r)[3:] for r in journeys.arrival_hubs(table, placings).collect()}
    assert found == {(tdid, scenery, date): last(tdid, date) for tdid, scenery, date in visits}


def test_trips(spark):
    """Trips over the end of a month, repeated rows, missing keys, days and instants, and days without a visit."""
    day = lambda n: dt.date(2024, 2, 28) + dt.timedelta(days=n)
    start = (day(0) - dt.date(1970, 1, 1)).days * DAY
    visits = [("a", 9, day(0)), ("a", 10, day(0)), ("a", 2, day(2)), ("a", 9, day(2)), ("a", 2, day(5)), ("b", 1, day(1)), ("b", 1, None), (None, 1, day(0))]
    seen = lambda *rows: spark.createDataFrame([(tdid, None if n is None else [t if t is None else start + t * DAY for t in n]) for tdid, n in rows], "tdid string, sentTime array<long>")
    tables = (
        spark.createDataFrame(visits + visits, "tdid string, scenery_id int, date_id date"),
        seen(("a", [1, 1, None]), ("a", [3]), ("c", [0]), ("b", None), (None, [1])),
        seen(("a", [1, 0]), ("b", []), ("b", [3])),
        seen(("a", [3]), ("b", [0]), ("b", [0])),
    )
    trips = journeys.visitor_trips(*tables)
    assert sorted(map(tuple, trips.collect())) == [
        ("a", day(0), day(3), 2, 2, 2, 1, "9,10,2"),
        ("a", day(5), day(5), 1, 0, 0, 0, "2"),
        ("b", day(0), day(1), 1, 0, 0, 1, "1"),
    ]
    assert trips.columns == ["tdid", "start_date", "end_date", "visit_days", "airport_days", "station_days", "hotel_days", "route"]
    plan = trips._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 3 and plan.count("Join") == 1  # each sighting is expanded and shuffled once
