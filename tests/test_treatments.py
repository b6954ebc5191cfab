"""Jobs on treatments, seed range, fire weather and cell intake against plain Python on small tables built here."""

import math
import random
import tempfile
from datetime import datetime

import numpy as np
import pytest

from burnscape.plans import landscape
from burnscape.sources.tables import FIRE_CELLS, TREATMENT_POLYGONS, VEGETATION_LOOKUP
from burnscape.streaming import take_in_cells
from rasters import NODATA, raster_tables


def polygon(key, project, done, box, hole=None):
    def ring(x0, y0, x1, y1):
        return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]

    row = dict(
        feature_id=key, project_id=project, part=0, treatment_type="burn", completed_at=done, crs="m",
        rings=[ring(*box)] + ([ring(*hole)] if hole else []), notes=None,
    )
    return tuple(row[f.name] for f in TREATMENT_POLYGONS.fields)


def holds(box, hole, x, y):
    return box[0] <= x <= box[2] and box[1] <= y <= box[3] and not (hole and hole[0] < x < hole[2] and hole[1] < y < hole[3])


@pytest.fixture(scope="module")
def shapes():
    """Boxes on and over the edges of a raster of 40 x 50 pixels, every other one with a hole; (year, project, box, hole)."""
    draw, found = random.Random(3), []
    for i in range(14):
        x, y, w, h = draw.uniform(-300, 1300), draw.uniform(-1300, 100), draw.uniform(40, 500), draw.uniform(40, 500)
        hole = (x + w / 4, y + h / 4, x + w / 2, y + h / 2) if i % 2 else None
        found.append((2015 + i % 4, None if i == 5 else f"p{i % 6}", (x, y, x + w, y + h), hole))
    return found


def as_polygons(spark, shapes):
    rows = [polygon(i, project, datetime(year, 12, 31, 12), box, hole) for i, (year, project, box, hole) in enumerate(shapes)]
    rows += [rows[0], polygon(99, "p0", None, (0.0, -900.0, 900.0, 0.0))]
    return spark.createDataFrame(rows, TREATMENT_POLYGONS)


def centres(height, width):
    return [(r, c, (c + 0.5) * 30, -(r + 0.5) * 30) for r in range(height) for c in range(width)]


def gap(box, hole, x, y):
    """Distance from a point to a box with a hole."""
    if holds(box, hole, x, y):
        return 0.0
    if hole and holds(box, None, x, y):
        return min(x - hole[0], hole[2] - x, y - hole[1], hole[3] - y)
    return math.hypot(max(box[0] - x, 0, x - box[2]), max(box[1] - y, 0, y - box[3]))


@pytest.mark.parametrize("tile", [8, 13])
def test_seed_range_for_any_tile_size(spark, tile):
    rng = np.random.default_rng(2)
    severity = np.where(rng.random((20, 24)) < 0.9, 400.0, 100.0)
    cover = np.where(rng.random((20, 24)) < 0.7, 1.0, 2.0)
    severity[0, 0] = NODATA
    rasters = {"a": ("severity", severity), "all": ("severity", np.full((2, 2), 300.0)), "lf_vegetation_type": ("vegetation_type", cover)}
    catalog, tiles = raster_tables(spark, rasters, tile)
    lookup = [dict(value=1, evt_lf=" tree", evt_name="a", seq=1), dict(value=2, evt_lf="Shrub", evt_name="b", seq=2)]
    lookup = spark.createDataFrame([tuple(r[f.name] for f in VEGETATION_LOOKUP.fields) for r in lookup], VEGETATION_LOOKUP)
    forest = (cover == 1) & (severity != NODATA)
    seeds = np.argwhere(forest & (severity <= 270)) * 30.0
    far = [np.sqrt(((seeds - at * 30.0) ** 2).sum(1)).min() for at in np.argwhere(forest & (severity > 270))]
    found = {r["raster_id"]: r for r in landscape.reseeding(catalog, tiles, lookup, reach=60.0).collect()}
    r = found["a"]
    assert (r["burnt_ha"], r["beyond_ha"]) == (pytest.approx(len(far) * 0.09), pytest.approx(sum(d > 60 for d in far) * 0.09))
    assert (r["mean_distance"], r["max_distance"]) == (pytest.approx(np.mean(far)), pytest.approx(max(far)))
    bare = found["all"]
    assert bare["beyond_ha"] == bare["burnt_ha"] > 0 and bare["mean_distance"] is bare["max_distance"] is None


def test_climate_anomaly_against_other_years(spark):
    world = {"x0": -180.0, "y0": 90.0, "pixel_w": 360.0, "pixel_h": 180.0}
    values = {"201808": 5.0, "201908": 9.0, "202008": 8.0, "202108": 4.0, "202109": 99.0}
    rasters = {f"t{m}": ("tmax", np.array([[v]])) for m, v in values.items()} | {"p201908": ("ppt", np.array([[3.0]]))}
    more = {name: {"yyyymm": name[1:], **world} for name in rasters}
    fires = {"s": "x/ca120200810_20190801_20210801_rdnbr.tif", "u": "x/none_rdnbr.tif"}
    grids = {name: ("severity", np.zeros((3, 3))) for name in fires} | rasters
    catalog, tiles = raster_tables(spark, grids, 4, **more, **{name: {"path": path} for name, path in fires.items()})
    found = {(r["raster_id"], r["variable"]): r for r in landscape.climate_anomalies(catalog, tiles).collect()}
    assert len(found) == 6
    others = [5.0, 9.0, 4.0]
    r = found["s", "tmax"]
    assert (r["month"], r["value"], r["years"], r["normal"], r["rank"]) == ("202008", 8.0, 3, pytest.approx(6.0), 2)
    assert (r["anomaly"], r["z_score"]) == (pytest.approx(2.0), pytest.approx(2.0 / np.std(others, ddof=1)))
    r = found["s", "ppt"]
    assert (r["value"], r["years"], r["normal"], r["anomaly"], r["z_score"], r["rank"]) == (None, 1, 3.0, None, None, None)
    r = found["s", "vpdmax"]
    assert (r["value"], r["years"], r["normal"], r["rank"]) == (None, 0, None, None)
    assert found["u", "tmax"]["month"] is None and found["u", "tmax"]["years"] == 0


def test_intake_takes_each_cell_once_over_restarts(spark):
    good = dict.fromkeys(FIRE_CELLS.names, 1) | {"fire": "f", "aspect_deg": -1}
    for f in FIRE_CELLS.fields:
        if f.dataType.typeName() == "double":
            good[f.name] = 1.0
    bad = {2: {"severity": NODATA, "x": float("nan")}, 3: {"fire": None, "fuel_model": -9999}, 4: {"ppt": float("inf"), "treated": None}}
    cells = [tuple((good | {"cell_id": i} | bad.get(i, {}))[c] for c in FIRE_CELLS.names) for i in range(6)]
    work = tempfile.mkdtemp(prefix="burnscape-intake-test-")
    for arrived in (cells[:4] + cells[:2], cells[1:]):
        spark.createDataFrame(arrived, FIRE_CELLS).coalesce(1).write.mode("append").parquet(f"{work}/in")
        take_in_cells(spark, f"{work}/in", f"{work}/out", f"{work}/progress", available_now=True).awaitTermination(120)
    found = spark.read.parquet(f"{work}/out")
    assert set(FIRE_CELLS.names) < set(found.columns)
    reasons = sorted((r["cell_id"], r["status"], r["reason"]) for r in found.collect() if r["reason"])
    assert reasons == [(2, "quarantined", "severity,x"), (3, "quarantined", "fuel_model,fire"), (4, "quarantined", "ppt,treated")]
    assert sorted(r["cell_id"] for r in found.where("status = 'accepted'").collect()) == [0, 1, 5]
