"""Density-based clusters of 2-D points per group, with a minimum cluster size.

The clustering follows the hierarchical density idea of HDBSCAN (Campello,
Moulavi and Sander, 2013): sweep a density threshold from high to low, track
how dense regions merge, keep only branches holding at least ``min_size``
points, and select the branches with the largest excess of mass.  Points in no
selected branch are noise, labelled 0.

Scale.  Points are counted on a grid of ``grid`` x ``grid`` cells per group.
The grid spans the middle 98% of the points in each direction and a margin;
points further out count in the border cells, so outliers do not coarsen it.
A cell's density is that of the smallest square around it that holds a quarter
of a minimum-size cluster, so dense and sparse regions are each resolved at their
own width.  Spark bins and counts the points and joins the labels back by cell;
only the per-group table of occupied cells -- at most ``grid``^2 rows, whatever
the number of points -- goes through the Python merge-tree step in
``applyInPandas``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 128
# Room around the middle 98% of the points, as a share of their span.
MARGIN = 0.1
# Least density inside a cluster, as a share of the density around its median point.
RIM = 0.02


def _find(parent: list[int], a: int) -> int:
    while parent[a] != a:
        parent[a] = parent[parent[a]]
        a = parent[a]
    return a


def cell_densities(dense: np.ndarray, k: float) -> np.ndarray:
    """Points per cell of the smallest square centred on each cell that holds ``k`` points."""
    grid = len(dense)
    sums = np.zeros((grid + 1, grid + 1))
    sums[1:, 1:] = dense.cumsum(0).cumsum(1)
    at = np.arange(grid)
    area = np.full(dense.shape, np.inf)
    held, size = np.zeros(dense.shape), 0.0
    for r in range(grid):
        lo, hi = np.maximum(at - r, 0), np.minimum(at + r + 1, grid)
        inside = sums[np.ix_(hi, hi)] - sums[np.ix_(lo, hi)] - sums[np.ix_(hi, lo)] + sums[np.ix_(lo, lo)]
        reached = np.isinf(area) & (inside >= k)
        # The square's edge lies between two whole radii, by the share of points still needed.
        share = (k - held[reached]) / (inside[reached] - held[reached])
        area[reached] = size + share * ((2 * r + 1) ** 2 - size)
        if not np.isinf(area).any():
            break
        held, size = inside, float((2 * r + 1) ** 2)
    return k / area


def label_cells(gx: np.ndarray, gy: np.ndarray, count: np.ndarray, min_size: int, grid: int = GRID) -> np.ndarray:
    """Cluster label (0 = noise, then 1..K by decreasing size) of every occupied cell."""
    dense = np.zeros((grid, grid))
    dense[gy, gx] = count
    occupied = gy.astype(np.int64) * grid + gx
    lam = cell_densities(dense, min(max(min_size / 4, 2.0), dense.sum())).ravel()
    # Empty cells take part: they are the valleys through which regions meet.
    count = dense.ravel()
    n_cells = len(count)
    order = np.lexsort((np.arange(n_cells), -lam)).tolist()

    # Merge tree: leaves 0..n_cells-1 are cells, internal nodes are merges at a density level.
    left: list[int] = [-1] * n_cells
    right: list[int] = [-1] * n_cells
    level: list[float] = list(lam)
    mass: list[float] = [float(x) for x in count]
    uf = list(range(n_cells))
    top = list(range(n_cells))  # union-find root -> current tree node
    added = np.zeros(n_cells, dtype=bool)
    for c in order:
        added[c] = True
        row, col = divmod(c, grid)
        for y in range(max(row - 1, 0), min(row + 2, grid)):
            for x in range(max(col - 1, 0), min(col + 2, grid)):
                o = y * grid + x
                if o == c or not added[o]:
                    continue
                rc, ro = _find(uf, c), _find(uf, o)
                if rc == ro:
                    continue
                node = len(level)
                left.append(top[rc])
                right.append(top[ro])
                level.append(float(lam[c]))
                mass.append(mass[top[rc]] + mass[top[ro]])
                uf[ro] = rc
                top[rc] = node

    roots = {top[_find(uf, c)] for c in range(n_cells)}
    # Condense: clusters are branches with at least min_size points.
    parent_cluster: list[int] = []
    birth: list[float] = []
    stability: list[float] = []
    cell_cluster = np.full(n_cells, -1, dtype=np.int64)

    def new_cluster(parent: int, at: float) -> int:
        parent_cluster.append(parent)
        birth.append(at)
        stability.append(0.0)
        return len(birth) - 1

    def fall_out(node: int, cid: int, at: float) -> None:
        stack = [node]
        while stack:
            x = stack.pop()
            if x < n_cells:
                cell_cluster[x] = cid
                stability[cid] += mass[x] * max(at - birth[cid], 0.0)
            else:
                stack.extend((left[x], right[x]))

    # Disconnected regions split from one whole-data root at density 0; a lone
    # region is the root itself, so it is never selected as a single cluster.
    root_cid = new_cluster(-1, 0.0)
    big_roots = [r for r in sorted(roots) if mass[r] >= min_size]
    stack: list[tuple[int, int]] = []
    for r in sorted(roots):
        if r not in big_roots:
            fall_out(r, root_cid, 0.0)
        elif len(big_roots) == 1:
            stack.append((r, root_cid))
        else:
            stack.append((r, new_cluster(root_cid, 0.0)))
    if stack:
        while stack:
            node, cid = stack.pop()
            if node < n_cells:
                fall_out(node, cid, level[node])
                continue
            a, b, at = left[node], right[node], level[node]
            big_a, big_b = mass[a] >= min_size, mass[b] >= min_size
            if big_a and big_b:
                stability[cid] += (mass[a] + mass[b]) * max(at - birth[cid], 0.0)
                stack.append((a, new_cluster(cid, at)))
                stack.append((b, new_cluster(cid, at)))
            elif big_a:
                fall_out(b, cid, at)
                stack.append((a, cid))
            elif big_b:
                fall_out(a, cid, at)
                stack.append((b, cid))
            else:
                fall_out(node, cid, at)

    # Excess-of-mass selection, children before parents; whole-tree roots are never selected.
    k = len(birth)
    children: list[list[int]] = [[] for _ in range(k)]
    for c in range(k):
        if parent_cluster[c] >= 0:
            children[parent_cluster[c]].append(c)
    best = list(stability)
    selected = [False] * k
    for c in range(k - 1, -1, -1):
        if parent_cluster[c] < 0:
            continue
        child_sum = sum(best[ch] for ch in children[c])
        if children[c] and child_sum > stability[c]:
            best[c] = child_sum
        else:
            selected[c] = True
            stack2 = list(children[c])
            while stack2:
                d = stack2.pop()
                selected[d] = False
                stack2.extend(children[d])

    def chosen(cid: int) -> int:
        while cid >= 0:
            if selected[cid]:
                return cid
            cid = parent_cluster[cid]
        return -1

    raw = np.array([chosen(int(c)) for c in cell_cluster], dtype=np.int64)
    for r in set(raw[occupied].tolist()) - {-1}:
        # Stray points around a cluster are noise, not its rim.
        inside = np.flatnonzero(raw == r)
        by_density = inside[np.argsort(lam[inside])]
        middle = np.searchsorted(count[by_density].cumsum(), count[inside].sum() / 2)
        raw[inside[lam[inside] < RIM * lam[by_density[middle]]]] = -1
    sizes: dict[int, float] = {}
    for r, m in zip(raw, count):
        if r >= 0 and m > 0:
            sizes[int(r)] = sizes.get(int(r), 0.0) + float(m)
    ranking = sorted(sizes, key=lambda r: (-sizes[r], r))
    names = {r: i + 1 for i, r in enumerate(ranking)}
    return np.array([names.get(int(r), 0) for r in raw[occupied]], dtype=np.int64)


def density_clusters(
    points: DataFrame,
    group_col: str,
    key_col: str,
    x_col: str,
    y_col: str,
    min_fraction: float = 0.05,
    min_points: int = 5,
    grid: int = GRID,
) -> DataFrame:
    """(group, key, cluster) with minimum cluster size max(min_points, floor(min_fraction * n))."""
    ends = [0.01, 0.99]
    ext = points.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(x_col, ends, 1000).alias("_x"),
        F.percentile_approx(y_col, ends, 1000).alias("_y"),
    )

    def cell(v: str, q: str):
        lo, span = F.col(q)[0], F.col(q)[1] - F.col(q)[0]
        rel = F.when(span > 0, ((F.col(v) - lo) / span + MARGIN) / (1 + 2 * MARGIN)).otherwise(F.lit(0.5))
        return F.floor(F.greatest(F.lit(0.0), F.least(rel, F.lit(1.0))) * (grid - 1)).cast("int")

    m = F.greatest(F.lit(min_points), F.floor(F.col("_n") * F.lit(min_fraction)).cast("int"))
    ext = ext.withColumn("_m", m)
    binned = points.join(ext, on=group_col, how="inner").select(
        group_col,
        key_col,
        cell(x_col, "_x").alias("_gx"),
        cell(y_col, "_y").alias("_gy"),
        F.col("_m"),
    )
    counts = binned.groupBy(group_col, "_gx", "_gy").agg(F.count(F.lit(1)).alias("_c"), F.first("_m").alias("_m"))

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        labels = label_cells(pdf["_gx"].to_numpy(), pdf["_gy"].to_numpy(), pdf["_c"].to_numpy(), int(pdf["_m"].iloc[0]), grid)
        return pd.DataFrame({group_col: pdf[group_col].to_numpy(), "_gx": pdf["_gx"].to_numpy(), "_gy": pdf["_gy"].to_numpy(), "cluster": labels.astype("int32")})

    schema = f"{group_col} string, _gx int, _gy int, cluster int"
    cell_labels = counts.groupBy(group_col).applyInPandas(per_group, schema=schema)
    out = binned.join(cell_labels, on=[group_col, "_gx", "_gy"], how="inner")
    return out.select(group_col, key_col, "cluster")
