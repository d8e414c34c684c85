"""Declared schemas of the input tables.

Reading with a declared schema skips footer inference, keeps column types
stable across deliveries and makes a changed upstream type fail at the scan
instead of somewhere downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_HUB_SIGHTINGS = _struct(
    ("tdid", _S),
    ("sentTime", T.ArrayType(_L)),
    ("id", _I),
    ("poiid", _S),
    ("name", _S),
    ("address", _S),
    ("lng", _D),
    ("lat", _D),
    ("province", _S),
    ("city", _S),
    ("district", _S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "scenic_visits": _struct(("scenery_id", _I), ("tdid", _S), ("date_id", T.DateType())),
    "cohort_lines": _struct(("line", _S)),
    "airport_sightings": _HUB_SIGHTINGS,
    "station_sightings": _HUB_SIGHTINGS,
    "hotel_sightings": _struct(
        ("tdid", _S),
        ("sentTime", T.ArrayType(_L)),
        ("poiid", _S),
        ("name", _S),
        ("address", _S),
        ("brand", _S),
        ("price", _S),
        ("province", _S),
        ("city", _S),
        ("district", _S),
        ("type_small", _S),
    ),
    "poi_points": _struct(("poiid", _S), ("lng", _D), ("lat", _D)),
    "brand_entries": _struct(("priority", _L), ("brand", _S), ("tier", _S)),
    "poi_targets": _struct(("poiid", _S), ("scenery_id", _I)),
    "residency": _struct(("tdid", _S), ("city", _S), ("times", _S)),
    "fence_lines": _struct(("fence", _S), ("line", _S)),
    "report_lines": _struct(("line", _S)),
    "load_lines": _struct(("line", _S)),
}

#: The travel fact table, in file order.
TRAVEL_FACT_SCHEMA = _struct(
    ("tdid", _S),
    ("scenery_id", _I),
    ("travel_type", _I),
    ("month_id", _I),
    ("id", _I),
    ("poiid", _S),
    ("name", _S),
    ("address", _S),
    ("lat", _D),
    ("lng", _D),
    ("province", _S),
    ("city", _S),
    ("district", _S),
    ("date_id", T.DateType()),
)
