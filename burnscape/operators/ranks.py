"""Ranks, running counts and exact quantiles without a global sort.

Every rank statistic here starts from ``value_counts``: one row per (group,
value) with the number of rows ``t`` holding it.  Raw rows are aggregated
map-side first, so a value (or group) holding a third of all rows collapses to a
single row before anything is shuffled.

``cumulative_below`` then gives every (group, value) the number of rows of the
same group with a smaller value.  It never puts a whole group into one task:
values are cut into buckets at approximate per-group quantiles, bucket totals
(at most ``buckets`` rows per group) are turned into offsets, and the running
count inside a bucket is a window over that bucket alone.

From ``below`` and ``t`` follow average ranks (``below + (t + 1) / 2``), the
tie term sum(t^3 - t), and exact order statistics for linear-interpolation
quantiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_all"


def _keys(by: Sequence[str] | str | None) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] | str | None = None, count_col: str = "t") -> DataFrame:
    """One row per (by..., value) with the count of rows holding it; null values are skipped."""
    keys = _keys(by)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def cumulative_below(
    counts: DataFrame,
    value_col: str,
    by: Sequence[str] | str | None = None,
    count_col: str = "t",
    buckets: int | None = None,
    extra_sums: Sequence[str] = (),
) -> DataFrame:
    """Add ``below`` (rows of the group with a smaller value) and ``n`` (group size).

    ``counts`` holds one row per (by..., value).  A group is cut into as many buckets as the
    session has shuffle partitions, 64 at least.  For every column ``c`` in
    ``extra_sums`` the same running sum is added as ``below_c`` with the group
    total ``total_c`` (for example positives and negatives of a score).
    Output keeps the input columns.
    """
    keys = _keys(by)
    grouped = counts
    gk = keys
    if not keys:
        grouped = counts.withColumn(_GROUP, F.lit(0))
        gk = [_GROUP]
    buckets = buckets or max(64, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = grouped.groupBy(*gk).agg(
        F.percentile_approx(F.col(value_col).cast("double"), probs, max(1000, 4 * buckets)).alias("_bounds")
    )
    with_bucket = grouped.join(bounds, on=gk, how="left").withColumn(
        "_b", F.size(F.filter(F.col("_bounds"), lambda x: x < F.col(value_col).cast("double")))
    ).drop("_bounds")
    sums = [count_col, *extra_sums]
    totals = with_bucket.groupBy(*gk, "_b").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sums])
    wg = Window.partitionBy(*gk).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*gk)
    off_cols = []
    for c in sums:
        off_cols.append(F.coalesce(F.sum(f"_bt_{c}").over(wg), F.lit(0)).alias(f"_off_{c}"))
        off_cols.append(F.sum(f"_bt_{c}").over(wall).alias(f"_tot_{c}"))
    offsets = totals.select(*gk, "_b", *off_cols)
    wb = Window.partitionBy(*gk, "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    within = with_bucket.select("*", *[F.coalesce(F.sum(c).over(wb), F.lit(0)).alias(f"_in_{c}") for c in sums])
    out = within.join(offsets, on=[*gk, "_b"], how="inner")
    out = out.withColumn("below", (F.col(f"_off_{count_col}") + F.col(f"_in_{count_col}")).cast("long"))
    out = out.withColumn("n", F.col(f"_tot_{count_col}").cast("long"))
    for c in extra_sums:
        out = out.withColumn(f"below_{c}", (F.col(f"_off_{c}") + F.col(f"_in_{c}")).cast("long"))
        out = out.withColumn(f"total_{c}", F.col(f"_tot_{c}").cast("long"))
    drop = ["_b"] + [f"_{k}_{c}" for c in sums for k in ("off", "in", "tot")]
    out = out.drop(*drop)
    if not keys:
        out = out.drop(_GROUP)
    return out


def midranks(df: DataFrame, value_col: str, by: Sequence[str] | str | None = None, buckets: int | None = None) -> DataFrame:
    """Average rank of every distinct value (ties share the mean rank).

    Returns (by..., value, t, below, n, rank).  Join it back on the value to
    rank rows, or weight by ``t`` to sum ranks without touching rows again.
    """
    counts = value_counts(df, value_col, by)
    cum = cumulative_below(counts, value_col, by, buckets=buckets)
    return cum.withColumn("rank", F.col("below").cast("double") + (F.col("t").cast("double") + F.lit(1.0)) / F.lit(2.0))


def tie_term(t: Column) -> Column:
    """t^3 - t in doubles (no integer overflow)."""
    td = t.cast("double")
    return td * td * td - td


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] | str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation at position (n - 1) p (R's type 7).

    One row per group with ``n`` and one column per probability.  Only the two
    order statistics around each position are picked, with conditional
    aggregates over the per-value running counts.
    """
    keys = _keys(by)
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    cum = cumulative_below(value_counts(df, value_col, by), value_col, by, buckets=buckets)
    v = F.col(value_col).cast("double")
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        h = (F.col("n") - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + F.lit(1), F.col("n") - F.lit(1))
        aggs.append(F.max(F.when((F.col("below") <= lo) & (lo < F.col("below") + F.col("t")), v)).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("below") <= hi) & (hi < F.col("below") + F.col("t")), v)).alias(f"_hi{i}"))
        aggs.append(F.max(h - lo).alias(f"_fr{i}"))
    gk = keys if keys else []
    res = cum.groupBy(*gk).agg(*aggs)
    cols = [*gk, "n"]
    for i, name in enumerate(names):
        lo_v, hi_v, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        cols.append((lo_v + fr * (hi_v - lo_v)).alias(name))
    return res.select(*cols)
