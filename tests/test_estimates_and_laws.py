"""Estimated counts stay within their error bounds; results obey the laws that tie them together;
the overlap clusters equal a direct evaluation of their sequential definition."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tests.helpers import duck_views
from wayfarer.plans import residency, visits

FOLDERS = ["sf0.01", "odd"]


def _within(estimates: dict, exact: dict, bound: float):
    assert set(estimates) == set(exact)
    for key, true in exact.items():
        assert abs(estimates[key] - true) <= max(bound * true, 1), (key, estimates[key], true)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimates_within_bounds(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duck_views(path)

    est = {(): r.cnt for r in residency.approx_device_count(spark, path).collect()}
    exact = {(): con.sql(residency.APPROX_DEVICE_COUNT_EXACT_SQL).fetchall()[0][0]}
    _within(est, exact, 0.05)

    est = {r.city: r.cnt for r in residency.approx_city_devices(spark, path).collect()}
    exact = dict(con.sql(residency.APPROX_CITY_DEVICES_EXACT_SQL).fetchall())
    _within(est, exact, 0.05)

    est = {(r.cities, r.time): r.tdid_cnt for r in residency.approx_combination_devices(spark, path).collect()}
    exact = {(c, t): n for c, t, n in con.sql(residency.APPROX_COMBINATION_DEVICES_EXACT_SQL).fetchall()}
    _within(est, exact, 0.05)

    got = residency.approx_cities_by_times(spark, path).collect()
    expected = {t: (c, n) for c, t, n in con.sql(residency.APPROX_CITIES_BY_TIMES_EXACT_SQL).fetchall()}
    assert {r.times: r.cities for r in got} == {t: c for t, (c, _) in expected.items()}
    _within({r.times: r.tdid_cnt for r in got}, {t: n for t, (_, n) in expected.items()}, 0.12)

    est = {(r.scenery_id, r.date_id): r.visitors for r in visits.approx_daily_scenery_visitors(spark, path).collect()}
    exact = {(s, d): n for s, d, n in con.sql(visits.APPROX_DAILY_SCENERY_VISITORS_EXACT_SQL).fetchall()}
    _within(est, exact, 0.08)

    est = {(r.scenery_id, r.month_id): r.devices for r in visits.approx_monthly_scenery_visitors(spark, path).collect()}
    exact = {(s, m): n for s, m, n in con.sql(visits.APPROX_MONTHLY_SCENERY_VISITORS_EXACT_SQL).fetchall()}
    _within(est, exact, 0.08)


def sequential_clusters(tie_sets):
    """The overlap clusters computed literally: per times, the smallest unassigned set leads and
    takes every unassigned set that shares a city with it."""
    by_times = defaultdict(dict)
    for times, cset, n in tie_sets:
        by_times[times][tuple(cset)] = n
    out = []
    for times, sets in by_times.items():
        left = sorted(sets)
        while left:
            leader = left[0]
            members = [s for s in left if set(s) & set(leader)]
            left = [s for s in left if s not in members]
            core = set.intersection(*[set(m) for m in members])
            out.append((",".join(sorted(core)), times, sum(sets[m] for m in members), True))
            out.extend((",".join(m), times, sets[m], False) for m in members if len(m) > len(core))
    return sorted(out)
