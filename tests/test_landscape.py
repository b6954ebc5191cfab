"""Patches, treatment outcomes, grouped autocorrelation and landscape conditions on small tables built here."""

from datetime import datetime

import numpy as np
import pytest

from burnscape.operators import neighbors
from burnscape.operators.patches import high_patches, label_pieces
from burnscape.plans import landscape
from burnscape.sources.tables import TREATMENT_POLYGONS
from rasters import NODATA, raster_tables

def _flood(grid, above):
    """Patches by walking from pixel to pixel: {first pixel: (pixels, mean)}."""
    left, found = {tuple(map(int, at)) for at in np.argwhere(grid > above)}, {}
    while left:
        first = min(left)
        todo, patch = [first], []
        left.remove(first)
        while todo:
            r, c = todo.pop()
            patch.append(grid[r, c])
            for at in [(r + i, c + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]:
                if at in left:
                    left.remove(at)
                    todo.append(at)
        found[first] = (len(patch), pytest.approx(np.mean(patch)))
    return found


@pytest.mark.parametrize("tile", [4, 7])
def test_patches_match_a_flood_fill_for_any_tile_size(spark, tile):
    rng = np.random.default_rng(3)
    grid = np.where(rng.random((17, 22)) < 0.35, 300.0 + rng.integers(0, 50, (17, 22)), 100.0)
    grid[rng.random(grid.shape) < 0.05] = NODATA
    catalog, tiles = raster_tables(spark, {"a": ("severity", grid), "b": ("severity", np.full((3, 3), 10.0))}, tile)
    got = {(r.first_row, r.first_col): (r.pixels, r.mean_severity) for r in high_patches(catalog, tiles, 270.0).collect()}
    assert got == _flood(grid, 270.0)


def test_winding_piece_gets_one_label():
    high = np.zeros((9, 9), bool)
    high[::2] = True
    high[1::4, -1] = high[3::4, 0] = True
    assert set(np.unique(label_pieces(high))) == {0, high.size}
    assert label_pieces(np.zeros((0, 4), bool)).size == 0


def test_outcomes_count_a_pixel_once_per_kind_and_only_if_treated_before_the_fire(spark):
    severity = np.array([[50.0, 150.0, 250.0, 350.0]])
    fuel = np.full((1, 4), 101.0)
    paths = {"s": {"path": "x/ca120200810_20190801_20210801_rdnbr.tif"}, "t": {"path": "x/none_rdnbr.tif"}}
    catalog, tiles = raster_tables(spark, {"s": ("severity", severity), "t": ("severity", severity), "lf_fuel_model": ("fuel_model", fuel)}, 4, **paths)

    def box(key, left, right, kind, done, project="p"):
        ring = [(left, -30.0), (right, -30.0), (right, 0.0), (left, 0.0), (left, -30.0)]
        row = dict(feature_id=key, project_id=project, part=0, treatment_type=kind, completed_at=done, crs="m", rings=[ring], notes=None)
        return tuple(row[f.name] for f in TREATMENT_POLYGONS.fields)

    before, after = datetime(2020, 8, 9), datetime(2020, 8, 11)
    polygons = spark.createDataFrame(
        [
            box(1, 0.0, 30.0, " Hand  Thinning", before),
            box(2, 0.0, 60.0, "hand thinning ", before),
            box(3, 0.0, 30.0, " ", before),
            box(4, 60.0, 120.0, "burn", after),
            box(5, 60.0, 120.0, "burn", None),
            box(6, 60.0, 120.0, "burn", before, project=None),
        ],
        TREATMENT_POLYGONS,
    )
    got = {(r.treated, r.treatment_type): (r.pixels, r.mean_severity, r.severe_share) for r in landscape.outcomes_by_fuel(catalog, tiles, polygons).collect()}
    assert got == {(0, None): (2, 300.0, 1.0), (1, "hand thinning"): (2, 100.0, 0.5), (1, None): (1, 50.0, 0.0)}


def test_conditions_need_a_month_with_all_climate_layers(spark):
    ground = np.arange(6.0).reshape(2, 3)
    world = {"x0": -180.0, "y0": 90.0, "pixel_w": 360.0, "pixel_h": 180.0}
    months = {"p1": "202001", "t1": "202001", "v1": "202001", "p2": "202002", "t2": "202002"}
    layers = {"p": "ppt", "t": "tmax", "v": "vpdmax"}
    rasters = {name: (layers[name[0]], np.array([[7.0]])) for name in months}
    catalog, tiles = raster_tables(
        spark, {"lf_elevation_m": ("elevation_m", ground), **rasters}, 4, **{name: {"yyyymm": m, **world} for name, m in months.items()}
    )
    rows = landscape.landscape_conditions(catalog, tiles).collect()
    assert {(r.ix, r.iy, r.yyyymm, r.ppt, r.pixels) for r in rows} == {(0, 0, "202001", 7.0, 1)}
    assert sorted(r.elevation_m for r in rows) == list(range(6))
    assert landscape.landscape_conditions(catalog.where("layer != 'vpdmax'"), tiles).count() == 0


def test_morans_i_by_group_covers_tiny_and_constant_groups(spark):
    rng = np.random.default_rng(5)
    groups = {"one": [3.0], "few": [1.0, 5.0, 2.0, 9.0], "same": [0.1] * 20, "many": rng.exponential(size=30).tolist()}
    rows = [(g, i * 100 + j, float(rng.random()), float(rng.random()), v) for i, (g, vs) in enumerate(groups.items()) for j, v in enumerate(vs)]
    points = spark.createDataFrame(rows, "fire string, k long, x double, y double, v double")
    edges = neighbors.spatial_neighbors(points, "k", k=8, by=["fire"])
    got = {r.fire: r for r in neighbors.morans_i(points, edges, "k", "v", by="fire").collect()}
    assert {g: r.n for g, r in got.items()} == {g: len(vs) for g, vs in groups.items()}
    assert got["one"].moran_i is got["one"].p_value is got["same"].moran_i is got["same"].p_value is None
    assert (got["few"].moran_i, got["few"].p_value) == (pytest.approx(-1 / 3), 1.0)
    alone = points.where("fire = 'many'")
    same = neighbors.morans_i(alone, neighbors.spatial_neighbors(alone, "k", k=8), "k", "v").first()
    assert got["many"].moran_i == pytest.approx(same.moran_i) and got["many"].p_value == pytest.approx(same.p_value)
