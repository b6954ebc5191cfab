"""Column functions: classes, sentinels, normal distribution, projection, polygon predicates."""

import math

import pytest
from burnscape.functions.classes import fuel_model_group, severity_binary, severity_class
from burnscape.functions.cleaning import nullify_sentinels


def test_severity_class_boundaries(spark):
    df = spark.createDataFrame([(-100.0,), (-99.0,), (100.0,), (270.0,), (270.5,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(severity_class("s")).collect()]
    assert got == ["Increased_Vegetation", "Low_Severity", "Low_Severity", "Moderate_Severity", "High Severity", None, None]
    b = [r[0] for r in df.select(severity_binary("s")).collect()]
    assert b[:5] == [0, 0, 0, 1, 1]


def test_fuel_groups_odd_codes(spark):
    codes = [90, 91, 94, 98, 100, 101, 110, 121, 149, 165, 181, 205, 204, None, -9999]
    df = spark.createDataFrame([(c,) for c in codes], "c int")
    got = [r[0] for r in df.select(fuel_model_group("c")).collect()]
    assert got == [
        "Other", "Non-Burnable", "Other", "Non-Burnable", "Other", "Grass", "Other", "Grass-Shrub",
        "Shrub", "Timber-Understory", "Timber Litter", "Other", "Slash-Blowdown", "Other", "Other",
    ]


def test_nullify_sentinels(spark):
    df = spark.createDataFrame([(-9999.0, -9999, -1), (float("inf"), 5, -9999), (float("nan"), None, 3)], "a double, b int, c int")
    got = nullify_sentinels(df).collect()
    assert got[0].a is None and got[0].b is None and got[0].c == -1
    assert got[1].a is None and got[1].b == 5 and got[1].c is None
    assert got[2].a is None


SQUARE_WITH_HOLE = [
    [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0), (0.0, 10.0), (0.0, 0.0)],
    [(4.0, 4.0), (6.0, 4.0), (6.0, 6.0), (4.0, 6.0), (4.0, 4.0)],
]


def _brute_contains(rings, px, py):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
            if cross == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                return True
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside
