"""Splits, folds, tiers, treatment flags and outcome flags against plain Python on small tables."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from burnscape.plans import datasets


def rectangle(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


@pytest.fixture(scope="module")
def treated(spark):
    """Rectangles, some with a hole, one without a project and one that covers very much."""
    draw = random.Random(5)
    shapes = [((-20_000.0, -20_000.0, 40_000.0, 2_500.0), None, "p0")]
    for i in range(25):
        x, y, w, h = draw.uniform(0, 30_000), draw.uniform(0, 30_000), draw.uniform(500, 9_000), draw.uniform(500, 9_000)
        hole = (x + w / 4, y + h / 4, x + 3 * w / 4, y + 3 * h / 4) if i % 2 else None
        shapes.append(((x, y, x + w, y + h), hole, None if i % 7 == 3 else f"p{i % 5}"))
    rows = [(i, project, 0, [rectangle(*outer)] + ([rectangle(*hole)] if hole else [])) for i, (outer, hole, project) in enumerate(shapes)]
    schema = "feature_id long, project_id string, part int, rings array<array<struct<x:double,y:double>>>"
    return spark.createDataFrame(rows, schema), [(outer, hole) for outer, hole, project in shapes if project]


def touches(box, outer, hole):
    x0, y0, x1, y1 = box
    meets = x0 <= outer[2] and x1 >= outer[0] and y0 <= outer[3] and y1 >= outer[1]
    return meets and not (hole and hole[0] < x0 and x1 < hole[2] and hole[1] < y0 and y1 < hole[3])


def test_cells_and_points_in_treated_ground(spark, treated):
    polygons, shapes = treated
    size, extent = 3000.0, (0.0, 0.0, 32_000.0, 32_000.0)
    cells = [("r", i, j, i * size, j * size, (i + 1) * size, (j + 1) * size, *extent) for i in range(11) for j in range(11)]
    names = "raster_id string, ix int, iy int, cell_xmin double, cell_ymin double, cell_xmax double, cell_ymax double"
    grid = spark.createDataFrame(cells, f"{names}, ext_xmin double, ext_ymin double, ext_xmax double, ext_ymax double")
    flags = {(r["ix"], r["iy"]): r["treated"] for r in datasets.cells_treated(grid, polygons).collect()}
    clamped = {c[1:3]: (c[3], c[4], min(c[5], extent[2]), min(c[6], extent[3])) for c in cells}
    assert flags == {key: int(any(touches(box, *s) for s in shapes)) for key, box in clamped.items()}
    assert 0 < sum(flags.values()) < len(flags)

    draw = random.Random(6)
    points = [(i, draw.uniform(-1000, 33_000), draw.uniform(-1000, 33_000)) for i in range(2000)]
    found = datasets.points_treated(spark.createDataFrame(points, "i int, x double, y double"), ["i"], polygons)
    assert {r["i"]: r["treated"] for r in found.collect()} == {i: int(any(touches((x, y, x, y), *s) for s in shapes)) for i, x, y in points}


def merged_by_hand(medians, k):
    """Complete linkage by trying every pair of groups."""
    groups = [[m] for m in sorted(medians)]
    while len(groups) > k:
        pairs = itertools.combinations(range(len(groups)), 2)
        i, j = min(pairs, key=lambda p: (max(groups[p[0]] + groups[p[1]]) - min(groups[p[0]] + groups[p[1]]), min(groups[p[0]])))
        groups[i] += groups.pop(j)
    return {frozenset(g) for g in groups}
