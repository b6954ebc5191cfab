"""Exact k-nearest-neighbour joins in blocks of space, and Moran's I on the neighbour graph.

Equal points are searched once: they form a site, which keeps its smallest keys, as many as
one query can need.  Each group (a fire, or everything) is cut at medians into blocks of about
``BLOCK`` sites.  Where to cut is read from one site in ``DRAWN``, which only sets the size of
the blocks; all sites are searched.  A site first looks in its own block, which gives a distance
within which its nearest must lie.  Only if that reaches into other blocks does it visit them,
so most sites move once, and none is copied to places where it isn't needed.  Each block meets
its sites through an equi-join on block numbers.  Ties go to the smaller neighbour key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burnscape.functions.normal import upper_p
from burnscape.session import materialize

#: From two getters of coordinates (query side and candidate side), given as arrays that broadcast.
DistanceFn = Callable[[Callable[[str], np.ndarray], Callable[[str], np.ndarray]], np.ndarray]

#: Sites of a block; sites for each one that is read to place the cuts; sites that look for their nearest together.
BLOCK, DRAWN, TOGETHER = 4096, 128, 32


def _parts(xs: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Row numbers of ``xs`` in parts of up to ``size`` rows that lie close together."""
    waiting = [np.arange(len(xs))]
    while waiting:
        part = waiting.pop()
        if len(part) <= size:
            yield part
            continue
        axis = np.ptp(xs[part], axis=0).argmax()
        order = part[np.argpartition(xs[part, axis], len(part) // 2)]
        waiting += [order[: len(part) // 2], order[len(part) // 2 :]]


def _cuts(xs: np.ndarray, size: int) -> dict[str, list]:
    """Median cuts of distinct points until ``size`` or fewer are left, and the box of every block.

    Cut i sends points up to ``at[i]`` on ``axis[i]`` to ``low[i]`` and others to ``high[i]``:
    another cut, or block b as -1 - b.
    """
    cuts: dict[str, list] = {name: [] for name in ("axis", "at", "low", "high", "box_from", "box_to")}
    ends = np.full(xs.shape[1], np.inf)
    waiting = [(xs, -ends, ends, None)]
    while waiting:
        part, start, end, above = waiting.pop()
        if len(part) > size:
            number, axis = len(cuts["at"]), int(np.ptp(part, axis=0).argmax())
            values = np.sort(part[:, axis])
            at = values[(len(values) - 1) // 2]
            if at == values[-1]:
                at = values[values < at][-1]
            low, middle_to, middle_from = part[:, axis] <= at, end.copy(), start.copy()
            middle_to[axis] = middle_from[axis] = at
            waiting += [(part[low], start, middle_to, ("low", number)), (part[~low], middle_from, end, ("high", number))]
            for name, value in {"axis": axis, "at": at, "low": 0, "high": 0}.items():
                cuts[name].append(value)
        else:
            number = -1 - len(cuts["box_from"]) // xs.shape[1]
            cuts["box_from"] += start.tolist()
            cuts["box_to"] += end.tolist()
        if above:
            cuts[above[0]][above[1]] = number
    return cuts


@dataclass
class _Blocks:
    """The cuts of all groups that have some, numbered through; a few numbers for each block."""

    root: np.ndarray
    axis: np.ndarray
    at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    box_from: np.ndarray
    box_to: np.ndarray
    #: First block of each block's group, and the one after the last.
    first: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, groups: list, dims: int) -> _Blocks:
        counts, sizes = [len(g["at"]) for g in groups], [len(g["box_from"]) // dims for g in groups]
        root, first = np.cumsum([0, *counts])[:-1], np.cumsum([0, *sizes])[:-1]

        def joined(name: str, kind: type = float) -> np.ndarray:
            return np.concatenate([np.array([], kind), *[np.array(g[name], kind) for g in groups]])

        def children(name: str) -> np.ndarray:
            to = joined(name, int)
            return np.where(to < 0, to - np.repeat(first, counts), to + np.repeat(root, counts))

        return cls(
            root, joined("axis", int), joined("at"), children("low"), children("high"),
            joined("box_from").reshape(-1, dims), joined("box_to").reshape(-1, dims), np.repeat(first, sizes), np.repeat(first + sizes, sizes),
        )

    def place(self, group: np.ndarray, xs: np.ndarray) -> np.ndarray:
        """The block of every point, -1 where its group has no cuts."""
        block = np.full(len(xs), -1)
        rows = np.flatnonzero(group >= 0)
        cut = self.root[group[rows]]
        while len(rows):
            cut = np.where(xs[rows, self.axis[cut]] <= self.at[cut], self.low[cut], self.high[cut])
            there = cut < 0
            block[rows[there]] = -1 - cut[there]
            rows, cut = rows[~there], cut[~there]
        return block


@dataclass
class _Search:
    """Looks for the nearest candidates of sites that share a block."""

    coords: list[str]
    wanted: int
    distance: DistanceFn
    blocks: _Blocks

    def _apart(self, q: np.ndarray, c: np.ndarray) -> np.ndarray:
        return self.distance(lambda v: q[..., self.coords.index(v)], lambda v: c[..., self.coords.index(v)])

    def nearest(self, q: np.ndarray, c: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of q, row of c, distance) of up to ``wanted`` candidates within ``reach``, sorted; ties by row of c."""
        found = [(np.array([], int), np.array([], int), np.array([]))]
        for part in _parts(q, TOGETHER):
            mine = q[part]
            middle = (mine.min(0) + mine.max(0)) / 2
            around, away = self._apart(mine, middle).max(), self._apart(c, middle)
            last = min(self.wanted, len(c)) - 1
            # By the triangle inequality nothing farther from the middle can be among the nearest.
            limit = min(np.partition(away, last)[last] + 2 * around, reach[part].max() + around) if len(c) > self.wanted else np.inf
            near = np.flatnonzero(~(away > limit * (1 + 1e-9) + 1e-8))
            if not len(near):
                continue
            apart = self._apart(mine[:, None], c[None, near])
            last = min(self.wanted, len(near)) - 1
            bound = np.minimum(np.partition(apart, last, axis=1)[:, last], reach[part])
            row, col = np.nonzero(apart <= bound[:, None])
            apart = apart[row, col]
            order = np.lexsort((col, apart, row))
            row = row[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < self.wanted
            found.append((part[row[kept]], near[col[order][kept]], apart[order][kept]))
        row, col, apart = (np.concatenate(f) for f in zip(*found))
        order = np.argsort(row, kind="stable")
        return row[order], col[order], apart[order]

    def visits(self, block: int, q: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of q, block) for every other block that may hold a candidate within ``reach``."""
        if block < 0:
            return np.array([], int), np.array([], int)
        others = np.arange(self.blocks.first[block], self.blocks.end[block])
        others, found = others[others != block], [(np.array([], int), np.array([], int))]

        def gap(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
            return self._apart(points, np.clip(points, self.blocks.box_from[boxes], self.blocks.box_to[boxes]))

        def close(rows: np.ndarray, boxes: np.ndarray) -> np.ndarray:
            middle = (q[rows].min(0) + q[rows].max(0)) / 2
            return boxes[gap(middle, boxes) <= (reach[rows].max() + self._apart(q[rows], middle).max()) * (1 + 1e-9) + 1e-8]

        others = close(np.arange(len(q)), others)
        for part in _parts(q, TOGETHER):
            boxes = close(part, others)
            row, col = np.nonzero(gap(q[part][:, None], boxes[None]) <= reach[part][:, None] * (1 + 1e-9) + 1e-8)
            found.append((part[row], boxes[col]))
        row, col = (np.concatenate(f) for f in zip(*found))
        order = np.argsort(row, kind="stable")
        return row[order], col[order]

    def run(self, batches: Iterator[pa.RecordBatch], group: list[str], first: bool) -> Iterator[pa.RecordBatch]:
        """One row per asking site from rows that hold a block's asking sites ``_q`` and candidates ``_c``."""

        def lists(rows: np.ndarray, count: int, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)

        for batch in batches:
            for i in range(batch.num_rows):
                asking, serving = (batch.column(name)[i].values for name in ("_q", "_c"))
                q, c = (np.column_stack([side.field(v).to_numpy() for v in self.coords]) for side in (asking, serving))
                keys = serving.field("_key")
                by_key = np.argsort(keys.to_numpy(zero_copy_only=False), kind="stable")
                row, col, apart = self.nearest(q, c[by_key], asking.field("_reach").to_numpy())
                near = pa.StructArray.from_arrays([pa.array(apart), keys.take(pa.array(by_key[col]))], ["distance", "key"])
                out = {g: batch.column(g).take(pa.array(np.full(len(q), i))) for g in group}
                out |= {v: pa.array(q[:, d]) for d, v in enumerate(self.coords)} | {"_near": lists(row, len(q), near)}
                if first:
                    reach = np.full(len(q), np.inf)
                    full = np.flatnonzero(np.bincount(row, minlength=len(q)) >= self.wanted)
                    reach[full] = apart[np.searchsorted(row, full, "right") - 1]
                    row, to = self.visits(batch.column("_block")[i].as_py(), q, reach)
                    out |= {"_reach": pa.array(reach), "_visits": lists(row, len(q), pa.array(to, pa.int64()))}
                yield pa.RecordBatch.from_pydict(out)


def grid_knn(
    points: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    coords: Sequence[str],
    k: int,
    distance: DistanceFn,
    query_col: str | None = None,
    candidate_col: str | None = None,
) -> DataFrame:
    """The ``k`` nearest other points of every point within its group.

    ``points`` has one row per key and group and the ``coords`` columns (numeric, never
    null).  ``distance(q, c)`` works out distances from two getters of these columns (query
    side and candidate side); it obeys the triangle inequality and never falls when a
    coordinate's difference grows.  Returns (group..., key, neighbor key, rank, distance) with
    rank 1 for the nearest.

    With ``query_col`` / ``candidate_col`` (boolean columns) only flagged rows
    ask for neighbours or serve as neighbours; a row may be both.
    """
    gk, axes = list(group_cols), list(coords)
    nb = f"neighbor_{key_col}" if not key_col.startswith("neighbor") else f"{key_col}_2"
    site = [*gk, *axes]
    asks = F.col(query_col) if query_col else F.lit(True)
    serves = F.col(candidate_col) if candidate_col else F.lit(True)
    values = [F.col(c).cast("double").alias(c) for c in axes]
    pts = materialize(points.select(*gk, *values, key_col, asks.alias("_isq"), serves.alias("_isc")).dropna(subset=site), "knn-points")

    # A site's own point may be among its nearest, so one more than k is looked for.
    wanted = k + 1
    smallest = F.row_number().over(Window.partitionBy(*site).orderBy(key_col))
    members = pts.where("_isc").withColumn("_r", smallest).where(F.col("_r") <= wanted)
    members = materialize(members.select(*site, F.col(key_col).alias("_key"), "_r"), "knn-sites")

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        cuts = _cuts(rows[axes].to_numpy(), BLOCK // DRAWN)
        return pd.DataFrame([{**{g: rows[g].iloc[0] for g in gk}, **cuts}] if cuts["at"] else [], columns=[*gk, *cuts])

    group_fields = [f"`{g}` {pts.schema[g].dataType.simpleString()}" for g in gk]
    cut_fields = ["axis array<int>, at array<double>, low array<int>, high array<int>, box_from array<double>, box_to array<double>"]
    drawn = members.where((F.col("_r") == 1) & (F.pmod(F.xxhash64(*axes), F.lit(DRAWN)) == 0)).select(*site)
    # A few numbers for each block.
    cuts = drawn.groupBy(*gk).applyInPandas(cut, ", ".join(group_fields + cut_fields)).collect()
    blocks = _Blocks.of(cuts, len(axes))

    @F.pandas_udf("long")
    def place(group: pd.Series, *xs: pd.Series) -> pd.Series:
        return pd.Series(blocks.place(group.to_numpy(), np.column_stack(xs)))

    def placed(rows: DataFrame) -> DataFrame:
        """Rows with the number of their block; -1 in groups of a single one."""
        if not gk:
            return rows.withColumn("_block", place(F.lit(0 if cuts else -1), *axes))
        if not cuts:
            return rows.withColumn("_block", F.lit(-1).cast("long"))
        numbers = rows.sparkSession.createDataFrame([(*[c[g] for g in gk], i) for i, c in enumerate(cuts)], ", ".join([*group_fields, "_cuts int"]))
        return rows.join(F.broadcast(numbers), gk, "left").withColumn("_block", place(F.coalesce("_cuts", F.lit(-1)), *axes)).drop("_cuts")

    block = [*gk, "_block"]
    held = placed(members).groupBy(*block).agg(F.collect_list(F.struct(*axes, "_key")).alias("_c"))
    search = _Search(axes, wanted, distance, blocks)
    found = f"_near array<struct<distance:double,key:{pts.schema[key_col].dataType.simpleString()}>>"
    fields = [*group_fields, *[f"`{c}` double" for c in axes], found]

    def met(asking: DataFrame, first: bool) -> DataFrame:
        """What sites find in the blocks that they are sent to; a block takes them in packs."""
        pack = F.floor(F.row_number().over(Window.partitionBy(*block).orderBy(*axes)) / BLOCK)
        packs = asking.withColumn("_pack", pack).groupBy(*block, "_pack").agg(F.collect_list(F.struct(*axes, "_reach")).alias("_q"))
        schema = ", ".join([*fields, "_reach double, _visits array<long>"] if first else fields)
        return packs.join(held, block).mapInArrow(lambda batches: search.run(batches, gk, first), schema)

    sites = pts.where("_isq").select(*site).distinct() if query_col or candidate_col else members.where("_r = 1").select(*site)
    own = materialize(met(placed(sites).withColumn("_reach", F.lit(float("inf"))), True), "knn-round")
    nearest = own.where(F.size("_visits") == 0).select(*site, "_near")
    if cuts:
        leaving = own.where(F.size("_visits") > 0)
        elsewhere = met(leaving.select(*site, "_reach", F.explode("_visits").alias("_block")), False)
        both = leaving.select(*site, "_near").unionByName(elsewhere.where(F.size("_near") > 0)).groupBy(*site)
        merged = both.agg(F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, wanted).alias("_near"))
        nearest = nearest.unionByName(materialize(merged, "knn-round"))
    others = F.slice(F.filter("_near", lambda n: n["key"] != F.col(key_col)), 1, k)
    return pts.where("_isq").join(nearest, on=site).select(*gk, key_col, F.posexplode(others).alias("_r", "_to")).select(
        *gk, key_col, F.col("_to.key").alias(nb), (F.col("_r") + 1).cast("int").alias("rank"), F.col("_to.distance").alias("distance")
    )


def euclidean(xs: Sequence[str]) -> DistanceFn:
    def fn(q, c):
        return np.sqrt(sum((q(x) - c(x)) * (q(x) - c(x)) for x in xs))

    return fn


def spatial_neighbors(
    points: DataFrame, key_col: str, x: str = "x", y: str = "y", k: int = 8, by: Sequence[str] = ()
) -> DataFrame:
    """The k nearest other points of the same ``by`` group (Euclidean in x, y), weight 1 / (number of neighbours)."""
    pts = points.select(*by, key_col, x, y)
    nn = grid_knn(pts, by, key_col, [x, y], k, euclidean([x, y]))
    nb = f"neighbor_{key_col}"
    found = F.count(F.lit(1)).over(Window.partitionBy(key_col)).cast("double")
    return nn.where(F.col(key_col).isNotNull()).select(key_col, nb, "rank", "distance", (F.lit(1.0) / found).alias("weight"))


def gower_distance(numeric: Sequence[str], categorical: Sequence[str]) -> DistanceFn:
    """Mean over variables of |a - b| (numbers already divided by their range) and 0/1 mismatch."""
    m = len(numeric) + len(categorical)

    def fn(q, c):
        parts = [np.abs(q(v) - c(v)) for v in numeric] + [np.where(q(v) == c(v), 0.0, 1.0) for v in categorical]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        return total / float(m)

    return fn


def _l1(numeric: Sequence[str]) -> DistanceFn:
    def fn(q, c):
        total = np.abs(q(numeric[0]) - c(numeric[0]))
        for v in numeric[1:]:
            total = total + np.abs(q(v) - c(v))
        return total

    return fn


def gower_knn(
    rows: DataFrame,
    group_col: str,
    key_col: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    k: int = 10,
) -> DataFrame:
    """Per group, each row's min(k, n - 1) nearest rows by Gower dissimilarity.

    Numbers are scaled by their range within the group (a zero range scales to
    0).  Gower distance is (sum of scaled absolute differences + number of
    label mismatches) / m, with m variables.  The search runs in levels of
    label mismatch p = 0, 1, ...: at level p every query meets, per label
    combination that differs from its own in exactly p labels, the k nearest
    rows of that combination by the numeric part alone (an exact search).  A query needs level p + 1 only while it has fewer
    than min(k, n - 1) neighbours or its k-th distance is at least (p + 1) / m,
    because every row at that level is at least that far.  So a 10th
    neighbour with a different label never forces a search of the whole group.
    """
    rng = rows.groupBy(group_col).agg(
        *[F.min(v).alias(f"_min_{v}") for v in numeric], *[F.max(v).alias(f"_max_{v}") for v in numeric], F.count(F.lit(1)).alias("_gn")
    )
    scaled = materialize(
        rows.join(rng, on=group_col, how="inner").select(
            group_col,
            key_col,
            *[
                F.when(F.col(f"_max_{v}") > F.col(f"_min_{v}"), (F.col(v) - F.col(f"_min_{v}")) / (F.col(f"_max_{v}") - F.col(f"_min_{v}")))
                .otherwise(F.lit(0.0))
                .cast("double")
                .alias(v)
                for v in numeric
            ],
            *categorical,
            "_gn",
        ),
        "gower-scaled",
    )
    m = float(len(numeric) + len(categorical))
    nb = f"neighbor_{key_col}"
    groups = [group_col, *categorical]
    combos = scaled.select(*groups).distinct()

    def finish(found: DataFrame, flags: list[Column]) -> DataFrame:
        total = F.col("distance")
        for f in flags:
            total = total + f
        return found.select(group_col, key_col, nb, (total / F.lit(m)).alias("distance"))

    # Level 0: neighbours with the same labels.
    level0 = grid_knn(scaled.select(*groups, key_col, *numeric), groups, key_col, list(numeric), k, _l1(numeric))
    found = materialize(finish(level0, [F.lit(0.0) for _ in categorical]), "gower-level")
    sizes = scaled.select(group_col, key_col, F.least(F.lit(k), F.col("_gn") - 1).alias("_keff"))
    for p in range(1, len(categorical) + 1):
        ranked = found.withColumn("_r", F.row_number().over(Window.partitionBy(group_col, key_col).orderBy("distance", nb)))
        kth = ranked.where(F.col("_r") <= k).groupBy(group_col, key_col).agg(F.count(F.lit(1)).alias("_got"), F.max("distance").alias("_kd"))
        status = sizes.join(kth, on=[group_col, key_col], how="left")
        need = status.where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("_keff")).unionByName(
            status.where((F.col("_got") >= F.col("_keff")) & (F.col("_kd") >= F.lit(p / m)))
        ).select(group_col, key_col)
        queries = scaled.join(need, on=[group_col, key_col], how="left_semi").select(
            group_col, key_col, *numeric, *[F.col(c).alias(f"_own_{c}") for c in categorical]
        )
        mismatch = [F.when(F.col(f"_own_{c}") == F.col(c), F.lit(0.0)).otherwise(F.lit(1.0)) for c in categorical]
        n_mis = mismatch[0]
        for x in mismatch[1:]:
            n_mis = n_mis + x
        targets = queries.join(combos, on=group_col, how="inner").where(n_mis == F.lit(float(p)))
        copies = targets.select(*groups, key_col, *numeric, *[c.alias(f"_mis{i}") for i, c in enumerate(mismatch)], F.lit(True).alias("_q"), F.lit(False).alias("_c"))
        cands = scaled.select(
            *groups, key_col, *numeric, *[F.lit(0.0).alias(f"_mis{i}") for i in range(len(categorical))], F.lit(False).alias("_q"), F.lit(True).alias("_c")
        )
        both = materialize(copies.unionByName(cands), "gower-level-input")
        if both.where(F.col("_q")).limit(1).count() == 0:
            break
        nn = grid_knn(both, groups, key_col, list(numeric), k, _l1(numeric), query_col="_q", candidate_col="_c")
        flags = copies.select(*groups, key_col, *[f"_mis{i}" for i in range(len(categorical))])
        nn = nn.join(flags, on=[*groups, key_col], how="inner")
        found = materialize(found.unionByName(finish(nn, [F.col(f"_mis{i}") for i in range(len(categorical))])), "gower-level")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(group_col, key_col).orderBy("distance", nb)).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group_col, key_col, nb, "rank", "distance")


# Groups of up to this many rows get drawn permutations; larger ones are near enough to normal.
DRAWN_UP_TO = 500


def _drawn_p(permutations: int, seed: int = 444):
    """Permutation p-value of one small group's Moran's I, from rows that hold a value and its neighbours' places."""

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_i")
        place = {key: i for i, key in enumerate(rows["_i"])}
        weights = np.zeros((len(rows), len(rows)))
        for i, (near, share) in enumerate(zip(rows["_near"], rows["_shares"])):
            weights[i, [place[key] for key in near]] = share
        z = rows["_z"].to_numpy()
        rng = np.random.default_rng(seed)
        shuffled = rng.permuted(np.tile(z, (permutations, 1)), axis=1)
        drawn = np.einsum("pi,pi->p", shuffled @ weights, shuffled)
        found, middle = z @ weights @ z, -(z @ z) / (len(z) - 1)
        side = 1 if found >= middle else -1
        extreme = int((side * drawn >= side * found - 1e-9 * (z @ z)).sum())
        return pd.DataFrame({"_group": [rows["_group"].iloc[0]], "_drawn": [(extreme + 1) / (permutations + 1)]})

    return draw


def morans_i(
    values: DataFrame, edges: DataFrame, key_col: str, value_col: str, permutations: int = 999, by: str | None = None
) -> DataFrame:
    """Moran's I over weighted edges per ``by`` group (or over all rows), with a permutation p-value.

    I = (n / S0) sum w_ij z_i z_j / sum z_i^2.  Keys are unique over all groups and edges
    stay within a group.  The p-value is the one-sided tail on the side of I, as a count of
    ``permutations`` shuffles would give it.  Groups of up to ``DRAWN_UP_TO`` rows are
    shuffled; for larger ones the tail is normal with the exact mean and variance of I over
    all permutations (Cliff and Ord), from edge sums S1 and S2 and the values' kurtosis.
    I and p are null for a single row and for equal values; where all rows are each
    other's neighbours every permutation gives the same I, and p is 1.
    """
    nb = f"neighbor_{key_col}"
    group = F.col(by) if by else F.lit(0)
    v = values.select(group.alias("_group"), F.col(key_col).alias("_i"), F.col(value_col).cast("double").alias("_v"))
    # One row per group; stored, so that its size decides whether it is broadcast.
    means = materialize(v.groupBy("_group").agg(F.count("*").alias("n"), F.avg("_v").alias("_mean"), (F.min("_v") == F.max("_v")).alias("_flat")), "moran-means")
    z = v.join(means, "_group").select("_group", "_i", "n", "_flat", (F.col("_v") - F.col("_mean")).alias("_z"))
    zz = z.groupBy("_group").agg(
        F.first("n").alias("n"), F.first("_flat").alias("_flat"), F.sum(F.col("_z") * F.col("_z")).alias("_m2"), F.sum(F.pow(F.col("_z"), 4)).alias("_m4")
    )
    e = edges.select(F.col(key_col).alias("_i"), F.col(nb).alias("_j"), F.col("weight").alias("_w"))
    zj = z.select(F.col("_i").alias("_j"), F.col("_z").alias("_zj"))
    linked = materialize(e.join(z, "_i").join(zj, "_j"), "moran-edges")
    cross = linked.groupBy("_group").agg(F.sum(F.col("_w") * F.col("_z") * F.col("_zj")).alias("_num"), F.sum("_w").alias("_s0"))
    # S1 = 1/2 sum (w_ij + w_ji)^2 over ordered pairs; S2 = sum_i (w_i. + w_.i)^2.
    both = linked.select("_group", "_i", "_j", "_w").union(linked.select("_group", F.col("_j"), F.col("_i"), "_w"))
    # Both orders of a pair have the same square, so each pair is moved once.
    s1 = (
        linked.groupBy("_group", F.least("_i", "_j").alias("_a"), F.greatest("_i", "_j").alias("_b")).agg(F.sum("_w").alias("_ws"))
        .groupBy("_group").agg(F.sum(F.col("_ws") * F.col("_ws")).alias("_s1"))
    )
    s2 = (
        both.groupBy("_group", "_i").agg(F.sum("_w").alias("_ws"))
        .groupBy("_group").agg(F.sum(F.col("_ws") * F.col("_ws")).alias("_s2"))
    )
    near = (
        linked.where(F.col("n") <= DRAWN_UP_TO)
        .groupBy("_group", "_i", "_z")
        .agg(F.collect_list(F.struct("_j", "_w")).alias("_to"))
        .select("_group", "_i", "_z", F.col("_to._j").alias("_near"), F.col("_to._w").alias("_shares"))
    )
    drawn = near.groupBy("_group").applyInPandas(_drawn_p(permutations), f"_group {means.schema['_group'].dataType.simpleString()}, _drawn double")
    t = zz
    for part in (cross, s1, s2, drawn):
        t = t.join(part, "_group", "left")

    n, s0 = F.col("n").cast("double"), F.col("_s0")
    flat = F.col("_flat")
    i_stat = F.when(~flat, F.try_divide(n * F.col("_num"), s0 * F.col("_m2")))
    b2 = F.try_divide(n * F.col("_m4"), F.col("_m2") * F.col("_m2"))
    e_i = F.try_divide(F.lit(-1.0), n - 1)
    num_a = n * ((n * n - 3 * n + 3) * F.col("_s1") - n * F.col("_s2") + 3 * s0 * s0)
    num_b = b2 * ((n * n - n) * F.col("_s1") - 2 * n * F.col("_s2") + 6 * s0 * s0)
    var_i = F.try_divide(num_a - num_b, (n - 1) * (n - 2) * (n - 3) * s0 * s0) - e_i * e_i
    tail = upper_p(F.abs(F.try_divide(i_stat - e_i, F.sqrt(F.greatest(var_i, F.lit(0.0))))))
    normal = (F.lit(float(permutations)) * tail + 1) / F.lit(float(permutations + 1))
    return t.select(
        *([F.col("_group").alias(by)] if by else []),
        i_stat.alias("moran_i"),
        F.when(~flat, F.coalesce("_drawn", normal)).alias("p_value"),
        F.col("n").cast("long").alias("n"),
        e_i.alias("expected"),
        var_i.alias("variance"),
    )
