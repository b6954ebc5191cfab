"""Grid density clusters recover planted blobs and label scattered points as noise."""

import collections

import numpy as np

from burnscape.operators import density


def _planted(seed=1):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal([0.25, 0.25], 0.04, (300, 2)), rng.normal([0.75, 0.7], 0.05, (200, 2))]
    scatter = rng.uniform(0, 1, (40, 2))
    return np.clip(np.vstack(blobs + [scatter]), 0, 0.9999)


def test_label_cells_finds_two_blobs():
    pts = _planted()
    g = (pts * 64).astype(int)
    counts = collections.Counter(map(tuple, g))
    keys = list(counts)
    labels = density.label_cells(np.array([k[0] for k in keys]), np.array([k[1] for k in keys]), np.array([counts[k] for k in keys]), 27, 64)
    by_cell = dict(zip(keys, labels))
    lab = np.array([by_cell[tuple(c)] for c in g])
    first = collections.Counter(lab[:300]).most_common(1)[0]
    second = collections.Counter(lab[300:500]).most_common(1)[0]
    assert first[0] != 0 and second[0] != 0 and first[0] != second[0]
    assert first[1] > 270 and second[1] > 170
    assert collections.Counter(lab[500:])[0] > 25


def test_density_clusters_per_group(spark):
    pts = _planted()
    rows = [("a", i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    # A second group holding one blob only: a lone region is never one whole cluster.
    rows += [("b", 10_000 + i, float(x), float(y)) for i, (x, y) in enumerate(pts[:300])]
    df = spark.createDataFrame(rows, "g string, k long, x double, y double")
    out = density.density_clusters(df, "g", "k", "x", "y").toPandas()
    assert len(out) == len(rows)
    a = out[out.g == "a"]
    first = a[a.k < 300].cluster.mode().iloc[0]
    second = a[(a.k >= 300) & (a.k < 500)].cluster.mode().iloc[0]
    assert first != 0 and second != 0 and first != second
    assert set(a.cluster.unique()) - {0} == {1, 2}


def test_one_far_outlier_changes_no_label(spark):
    rows = [("a", i, float(x), float(y)) for i, (x, y) in enumerate(_planted())]
    schema = "g string, k long, x double, y double"
    plain = density.density_clusters(spark.createDataFrame(rows, schema), "g", "k", "x", "y").toPandas().set_index("k").cluster
    far = density.density_clusters(spark.createDataFrame([*rows, ("a", 9999, 1e6, -1e6)], schema), "g", "k", "x", "y").toPandas().set_index("k").cluster
    assert far[9999] == 0
    assert (far[plain.index] == plain).mean() > 0.98
