"""Property checks of the column helpers against plain Python on generated inputs."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayfarer.functions.subsets import explode_subsets
from wayfarer.functions.text import strip_control

small_lists = st.lists(st.lists(st.sampled_from(["A", "B", "C", "D"]), min_size=1, max_size=6), min_size=1, max_size=6)
padded_text = st.lists(
    st.text(alphabet=st.sampled_from([" ", "\t", "\x00", "\x1f", "a", "b", "|", " ", "中"]), max_size=8), min_size=1, max_size=10
)


def _position_subsets(items):
    return [list(c) for r in range(1, len(items) + 1) for c in itertools.combinations(items, r)]


@settings(max_examples=8, deadline=None)
@given(small_lists)
def test_subsets_are_all_position_subsets(spark, lists):
    df = spark.createDataFrame([(i, items) for i, items in enumerate(lists)], "k int, items array<string>")
    got = {}
    for row in explode_subsets(df, "items").collect():
        got.setdefault(row.k, []).append(list(row.subset))
    for i, items in enumerate(lists):
        assert sorted(got[i]) == sorted(_position_subsets(items))


@settings(max_examples=8, deadline=None)
@given(padded_text)
def test_strip_control_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strip_control(F.col("t"))).collect()]
    control = "".join(chr(c) for c in range(0x21))
    assert got == [t.strip(control) for t in texts]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_102_444_800_000), min_size=1, max_size=20))
def test_instant_day_matches_python(spark, instants):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from wayfarer.functions.calendar import instant_day

    df = spark.createDataFrame([(ms,) for ms in instants], "ms long")
    got = df.select(instant_day("ms"), instant_day("ms", "Asia/Shanghai")).collect()
    for ms, row in zip(instants, got):
        moment = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
        assert row[0] == moment.date()
        assert row[1] == moment.astimezone(ZoneInfo("Asia/Shanghai")).date()


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(alphabet=st.sampled_from(["a", "b", "0", " ", "\t"]), max_size=5),
            st.integers(min_value=-99999, max_value=99999),
            st.sampled_from(["", " ", "\t"]),
            st.sampled_from(["", "|202403", "|x|y"]),
        ),
        min_size=1,
        max_size=10,
    )
)
def test_cohort_parsing_matches_python(spark, parts):
    from wayfarer.sources.cohort import parse_cohort

    # Made-up export lines: device text, attraction id, padding and optional extra fields.
    lines = [f"{dev}|{pad}{sid}{pad}{extra}" for dev, sid, pad, extra in parts]
    control = "".join(chr(c) for c in range(0x21))
    expected = [(line.split("|")[0].strip(control), int(line.split("|")[1].strip(control))) for line in lines if line]
    got = [tuple(r) for r in parse_cohort(spark.createDataFrame([(x,) for x in lines], "line string")).collect()]
    assert sorted(got) == sorted(expected)


def _python_fact_check(line: str):
    """The fact-file rules restated in plain Python: None when the line loads, else the failed field."""
    import datetime as dt
    import re

    names = ["tdid", "scenery_id", "travel_type", "month_id", "id", "poiid", "name", "address", "lat", "lng",
             "province", "city", "district", "date_id"]
    kinds = ["s", "i", "i", "i", "i", "s", "s", "s", "d", "d", "s", "s", "s", "date"]
    fields = line.split(",")
    if len(fields) != 14:
        return "count"
    for name, kind, value in zip(names, kinds, fields):
        if value == "":
            continue
        if kind == "i" and not (re.fullmatch(r"[+-]?[0-9]+", value) and -(2**31) <= int(value) < 2**31):
            return name
        if kind == "d" and not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return name
        if kind == "date":
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
                return name
            try:
                dt.date.fromisoformat(value)
            except ValueError:
                return name
        if kind == "s" and len(value) > 256:
            return name
    return None


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["", "7", "-3", "2147483648", "x1", "1.5", ".5", "1e3", "null", "2024-02-29", "2023-02-29", "a" * 257, "中"]),
            min_size=12,
            max_size=16,
        ),
        min_size=1,
        max_size=12,
    )
)
def test_fact_line_rules_match_python(spark, rows):
    from wayfarer.sources.fact_lines import parse_fact_lines

    # Made-up fact lines built from valid and invalid field values.
    lines = [",".join(fields) for fields in rows]
    parsed = parse_fact_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "reason").collect()
    assert len(parsed) == len([x for x in lines if x])
    for row in parsed:
        failed = _python_fact_check(row.line)
        if failed is None:
            assert row.reason is None, (row.line, row.reason)
        elif failed == "count":
            assert row.reason.startswith("expected 14 fields")
        else:
            assert row.reason.startswith(failed + " "), (row.line, row.reason, failed)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.lists(st.sampled_from(["Sun", "Inn", "Moon", " ", "-"]), max_size=4)),
            st.one_of(st.none(), st.sampled_from(["x;MID", "x;BUDGET", "x;LUX", "MIDBUDGET", ""])),
        ),
        min_size=1,
        max_size=12,
    )
)
def test_brand_rule_matches_python(spark, rows):
    from wayfarer.functions.brands import with_normalized_brand

    entries = [(1, "Sun Inn", "MID"), (2, "", "MID"), (3, "Sun", "BUDGET"), (4, "Moon", "MID")]
    dictionary = spark.createDataFrame(entries, "priority long, brand string, tier string")
    brands = [(b if b is None else "".join(b), t) for b, t in rows]

    def rule(brand, type_small):
        if type_small is None or not any(tier in type_small for tier in ("MID", "BUDGET")):
            return brand, type_small
        for _, name, tier in entries:
            if name and brand is not None and name in brand:
                return name, tier
        return "", type_small

    df = spark.createDataFrame(brands, "brand string, type_small string")
    got = [tuple(r) for r in with_normalized_brand(df, dictionary).select("brand", "type_small", "norm_brand", "norm_type").collect()]
    assert sorted(got, key=repr) == sorted(((b, t, *rule(b, t)) for b, t in brands), key=repr)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["d1", "d2", "d3"]),
            st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(min_value=0, max_value=5 * 86_400_000)), max_size=4)),
            st.sampled_from([1, 2]),
            st.sampled_from(["", None, "P1"]),
        ),
        min_size=1,
        max_size=15,
    ),
    st.lists(st.tuples(st.sampled_from(["d1", "d2", "d4"]), st.sampled_from([7, 8])), max_size=6),
)
def test_travel_facts_match_python(spark, sightings, cohort):
    import datetime as dt

    from wayfarer.operators import travel

    schema = (
        "tdid string, sentTime array<bigint>, id int, poiid string, name string, address string, "
        "lng double, lat double, province string, city string, district string"
    )
    rows = [(d, ts, h, p, "Hub", None, 1.0, 2.0, "P", "C", None) for d, ts, h, p in sightings]
    sdf = spark.createDataFrame(rows, schema)
    cdf = spark.createDataFrame(cohort, "tdid string, scenery_id int")

    def expected(require_poi, travel_type):
        out = set()
        for d, ts, h, p, *_ in rows:
            if require_poi and not p:
                continue
            days = {dt.date(1970, 1, 1) + dt.timedelta(days=t // 86_400_000) for t in (ts or []) if t is not None}
            for day in days:
                for cd, sid in cohort:
                    if cd == d:
                        out.add((d, sid, travel_type, day.year * 100 + day.month, h, p, "Hub", None, 2.0, 1.0, "P", "C", None, day))
        return sorted(out, key=repr)

    got_air = sorted((tuple(r) for r in travel.airport_visits(sdf, cdf).collect()), key=repr)
    got_rail = sorted((tuple(r) for r in travel.train_visits(sdf, cdf).collect()), key=repr)
    assert got_air == expected(False, 0)
    assert got_rail == expected(True, 1)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["g1", "g2", "g3"]),
            st.integers(min_value=0, max_value=3),
            st.sampled_from(["p1", "p2", None]),
            st.sampled_from(["五星级宾馆A", "四星级宾馆", "三星级宾馆B", "Plain", None]),
        ),
        min_size=1,
        max_size=15,
        unique=True,
    )
)
def test_star_class_choice_matches_python(spark, rows):
    from wayfarer.operators.hotels import pick_by_star_class

    def stars(brand):
        if brand is None:
            return 0
        return next((n for label, n in (("五星级宾馆", 5), ("四星级宾馆", 4), ("三星级宾馆", 3)) if label in brand), 0)

    def order(row):
        # Ascending with NULLs first: a NULL sorts before any value.
        return tuple((value is not None, value) for value in row[1:])

    expected = {}
    for group in {r[0] for r in rows}:
        cands = sorted((r for r in rows if r[0] == group), key=order)
        top = max(stars(r[3]) for r in cands)
        chosen = [r for r in cands if stars(r[3]) == top][-1] if top > 0 else cands[0]
        expected[group] = chosen
    df = spark.createDataFrame(rows, "grp string, pos int, poiid string, brand string")
    got = {r.grp: (r.grp, r.pos, r.poiid, r.brand) for r in pick_by_star_class(df, ["grp"], ["pos", "poiid", "brand"]).collect()}
    assert got == expected


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["map-1", "drawn-1", "map-2", "zone"]), st.sampled_from(["d1", "d2", "d2 ", "", "D1"])),
        min_size=1,
        max_size=20,
    )
)
def test_fence_matrix_matches_python(spark, rows):
    from wayfarer.operators.audience import fence_overlap_matrix, monthly_fence_overlap

    lines = {}
    for fence, line in rows:
        lines.setdefault(fence, set())
        if line:
            lines[fence].add(line)
    names = sorted(lines)
    expected = sorted(
        (a, b, len(lines[a]), len(lines[b]), len(lines[a] & lines[b])) for i, a in enumerate(names) for b in names[i + 1:]
    )
    df = spark.createDataFrame(rows, "fence string, line string")
    assert sorted(tuple(r) for r in fence_overlap_matrix(df).collect()) == expected

    months = sorted(m for m in {n[4:] for n in names if n.startswith("map-")} if f"drawn-{m}" in lines)
    monthly = [(m, len(lines[f"map-{m}"]), len(lines[f"drawn-{m}"]), len(lines[f"map-{m}"] & lines[f"drawn-{m}"])) for m in months]
    assert sorted(tuple(r) for r in monthly_fence_overlap(df).collect()) == monthly
