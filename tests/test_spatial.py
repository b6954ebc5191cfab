"""Moran's I against numpy: the exact statistic and a brute-force permutation p-value."""

import numpy as np
import pytest

from burnscape.operators import neighbors


def _brute_knn(xy: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    out = []
    for a in range(len(ids)):
        d = np.sqrt(((xy - xy[a]) ** 2).sum(1))
        order = sorted((d[b], ids[b], b) for b in range(len(ids)) if b != a)[:k]
        out += [(a, b, 1.0 / len(order)) for _, _, b in order]
    return out


@pytest.mark.parametrize("smooth", [True, False])
def test_morans_i_matches_brute_force(spark, smooth):
    rng = np.random.default_rng(7)
    n = 120
    xy = rng.random((n, 2))
    # Values either follow a smooth surface (autocorrelated) or are pure noise.
    vals = (np.sin(6 * xy[:, 0]) + np.cos(5 * xy[:, 1]) + 0.2 * rng.normal(size=n)) if smooth else rng.normal(size=n)
    ids = np.arange(n) * 3 + 1
    pts = spark.createDataFrame([(int(i), float(x), float(y), float(v)) for i, (x, y), v in zip(ids, xy, vals)], "cell_id long, x double, y double, severity double")
    edges = neighbors.spatial_neighbors(pts, "cell_id", "x", "y", k=8)
    got = neighbors.morans_i(pts, edges, "cell_id", "severity").collect()[0]

    ed = _brute_knn(xy, ids, 8)
    z = vals - vals.mean()

    def stat(zz):
        return sum(w * zz[a] * zz[b] for a, b, w in ed) / (zz**2).sum()

    observed = stat(z)
    assert got.moran_i == pytest.approx(observed, rel=1e-9)
    assert got.n == n
    perm_rng = np.random.default_rng(11)
    perms = np.array([stat(perm_rng.permutation(z)) for _ in range(999)])
    mean = perms.mean()
    b = (perms >= observed).sum() if observed >= mean else (perms <= observed).sum()
    assert got.p_value == pytest.approx((b + 1) / 1000, abs=0.03)


def _nearest(points, k):
    """The k nearest others of every point by comparing all pairs."""
    found = {}
    for key, x, y in points:
        order = sorted((((x - u) ** 2 + (y - v) ** 2) ** 0.5, other) for other, u, v in points if other != key)
        found[key] = [other for _, other in order[:k]]
    return found


def _points(rng, equal):
    """Two clusters of unlike density, many equal points, and one far outlier."""
    dense, loose = rng.normal(0, 0.001, (250, 2)), rng.normal(5, 2, (250, 2))
    rows = [*dense.tolist(), *loose.tolist(), *[[1.0, 1.0]] * equal, [1e9, -1e9]]
    return [(int(i), *row) for i, row in zip(rng.permutation(len(rows)), rows)]


def test_neighbors_with_an_outlier_and_equal_points(spark):
    points = _points(np.random.default_rng(3), 200)
    edges = neighbors.spatial_neighbors(spark.createDataFrame(points, "cell_id long, x double, y double"), "cell_id", k=8).collect()
    found = {}
    for e in sorted(edges, key=lambda e: (e["cell_id"], e["rank"])):
        found.setdefault(e["cell_id"], []).append(e["neighbor_cell_id"])
    assert found == _nearest(points, 8)


def test_pairs_grow_with_the_rows(spark, monkeypatch):
    met = []
    real = neighbors.materialize

    def stored(rows, name="stage"):
        if name == "knn-round":
            met.append(rows)
        return real(rows, name)

    monkeypatch.setattr(neighbors, "materialize", stored)
    points = spark.createDataFrame(_points(np.random.default_rng(3), 20_000), "cell_id long, x double, y double")
    edges = neighbors.spatial_neighbors(points, "cell_id", k=8)
    assert edges.count() == 8 * points.count()
    assert len(met) < 40 and all("CartesianProduct" not in r._jdf.queryExecution().executedPlan().toString() for r in met)


def test_neighbors_of_small_groups(spark):
    rows = [("a", 1, 0.0, 0.0), ("b", 2, 0.0, 0.0), ("b", 3, 0.0, 0.0), ("c", 4, 1.0, 0.0), ("c", 5, 2.0, 0.0), ("c", 6, 4.0, 0.0)]
    edges = neighbors.spatial_neighbors(spark.createDataFrame(rows, "fire string, cell_id long, x double, y double"), "cell_id", k=8, by=["fire"])
    assert sorted((e["cell_id"], e["neighbor_cell_id"], e["weight"]) for e in edges.collect()) == [
        (2, 3, 1.0), (3, 2, 1.0), (4, 5, 0.5), (4, 6, 0.5), (5, 4, 0.5), (5, 6, 0.5), (6, 4, 0.5), (6, 5, 0.5)
    ]
    assert neighbors.spatial_neighbors(spark.createDataFrame([], "cell_id long, x double, y double"), "cell_id").count() == 0


def test_pairs_are_ranked_where_they_meet(spark, monkeypatch):
    plans, store = [], neighbors.materialize

    def noted(rows, name):
        if name == "knn-round":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return store(rows, name)

    monkeypatch.setattr(neighbors, "materialize", noted)
    points = spark.range(400).selectExpr("id", "cast(id % 20 as double) x", "cast(id div 20 as double) y")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert neighbors.spatial_neighbors(points, "id", k=4).count() == 1600
    finally:
        spark.conf.set(limit, before)
    # Above the join of sites and candidates nothing is shuffled again.
    assert "Exchange" not in plans[0].split("SortMergeJoin")[0]


def test_neighbors_across_blocks(spark, monkeypatch):
    """Sites move to the blocks that their nearest may be in, not to all places around them."""
    monkeypatch.setattr(neighbors, "BLOCK", 64)
    monkeypatch.setattr(neighbors, "DRAWN", 2)
    rounds, store = [], neighbors.materialize

    def noted(rows, name):
        stored = store(rows, name)
        if name == "knn-round":
            rounds.append(stored)
        return stored

    monkeypatch.setattr(neighbors, "materialize", noted)
    rng = np.random.default_rng(5)
    grid = [(float(i % 30), float(i // 30)) for i in range(900)]
    rows = [*grid, *rng.normal(12, 0.5, (500, 2)).tolist(), *[(3.0, 3.0)] * 40, (1e7, 5.0)]
    points = [(int(i), *row) for i, row in zip(rng.permutation(len(rows)), rows)]
    edges = neighbors.spatial_neighbors(spark.createDataFrame(points, "cell_id long, x double, y double"), "cell_id", k=8).collect()
    found = {}
    for e in sorted(edges, key=lambda e: (e["cell_id"], e["rank"])):
        found.setdefault(e["cell_id"], []).append(e["neighbor_cell_id"])
    assert found == _nearest(points, 8)
    assert len(rounds) == 2
    visits = rounds[0].selectExpr("sum(size(_visits)) v").first().v
    assert 0 < visits < 3 * len(set(map(tuple, rows)))


def test_asking_points_far_from_those_that_serve(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK", 32)
    monkeypatch.setattr(neighbors, "DRAWN", 2)
    rows = [(i % 3 and "a" or "b", i, float(i % 40), float(i // 40), abs(i % 40 - 20) < 12) for i in range(1600)]
    points = spark.createDataFrame(rows, "fire string, id long, x double, y double, asks boolean").selectExpr("*", "not asks serves")
    near = neighbors.grid_knn(points, ["fire"], "id", ["x", "y"], 1, neighbors.euclidean(["x", "y"]), query_col="asks", candidate_col="serves")
    found = {r["id"]: (r["distance"], r["neighbor_id"]) for r in near.collect()}
    assert found == {
        i: min((((x - u) ** 2 + (y - v) ** 2) ** 0.5, j) for g, j, u, v, other in rows if not other and g == f) for f, i, x, y, asks in rows if asks
    }
