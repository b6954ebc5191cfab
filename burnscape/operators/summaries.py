"""Grouped summaries: the numbers behind severity charts and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from burnscape.operators.ranks import exact_quantiles


def group_centroids(df: DataFrame, by: str = "fire", x: str = "x", y: str = "y") -> DataFrame:
    """Mean x, y per group (nulls ignored) and the row count."""
    return df.groupBy(by).agg(F.avg(x).alias(x), F.avg(y).alias(y), F.count(F.lit(1)).alias("n"))


def group_medians(df: DataFrame, value_col: str = "severity", by: str | Sequence[str] = "fire", name: str = "median_severity") -> DataFrame:
    """Exact median (type 7) per group, with the group size."""
    q = exact_quantiles(df, value_col, [0.5], names=[name], by=by)
    keys = [by] if isinstance(by, str) else list(by)
    return q.select(*keys, name, "n")


def histogram_density(df: DataFrame, value_col: str = "severity", by: str = "fire", width: float = 25.0) -> DataFrame:
    """Bins centred on multiples of ``width``, closed on the right; density = count / (n * width)."""
    b = F.ceil(F.col(value_col) / F.lit(float(width)) - F.lit(0.5)).cast("long")
    counts = df.where(F.col(value_col).isNotNull()).groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    totals = df.groupBy(by).agg(F.count(F.lit(1)).alias("_nf"))
    out = counts.join(totals, on=by, how="inner")
    return out.select(
        by,
        "bin",
        (F.col("bin").cast("double") * F.lit(float(width))).alias("center"),
        "count",
        (F.col("count").cast("double") / (F.col("_nf").cast("double") * F.lit(float(width)))).alias("density"),
    )


def category_counts(df: DataFrame, by: str, category: str) -> DataFrame:
    """Rows per (group, category), null being a category of its own."""
    return df.groupBy(by, category).agg(F.count(F.lit(1)).alias("n"))


def composition(df: DataFrame, by: str | Sequence[str], category: str) -> DataFrame:
    """Rows per (group, category) and their share of the group."""
    keys = [by] if isinstance(by, str) else list(by)
    counts = df.groupBy(*keys, category).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n").cast("double") / F.sum("n").over(Window.partitionBy(*keys)).cast("double"))


def boxplot_stats(df: DataFrame, value_col: str = "severity", by: str | Sequence[str] = "fire") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts per group."""
    keys = [by] if isinstance(by, str) else list(by)
    q = exact_quantiles(df, value_col, [0.25, 0.5, 0.75], names=["q1", "median", "q3"], by=keys)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col(value_col)
    joined = df.where(v.isNotNull()).join(q, on=keys, how="inner")
    stats = joined.groupBy(*keys).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo) | (v > hi), 1).otherwise(0)).cast("long").alias("n_outliers"),
    )
    return q.join(stats, on=keys, how="inner").select(
        *keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def column_summary(df: DataFrame, by: str, groups: Sequence[str], numbers: Sequence[str], labels: Sequence[str], sentinel: float = -9999.0) -> DataFrame:
    """Range, different values, gaps and rarest value of every column, one row per group and column.

    Returns ``by``, ``variable``, ``n`` (rows of the group), ``missing`` (nulls), ``sentinels``
    (``sentinel`` and numbers that are not finite), ``distinct_values``, ``minimum`` and
    ``maximum`` (null for labels) and ``smallest_class`` (rows with the rarest value), the last
    four over all other values.  Every one of ``groups`` has its rows, also without data.
    """
    number = lambda c: F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("label"))
    label = lambda c: F.struct(F.lit(c).alias("variable"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("label"))
    values = df.select(by, F.inline(F.array(*map(number, numbers), *map(label, labels))))
    # Equal values are counted before anything is shuffled.
    counts = values.groupBy(by, "variable", "number", "label").agg(F.count("*").alias("rows"))
    value = F.col("number")
    missing = value.isNull() & F.col("label").isNull()
    unusable = F.coalesce((value == sentinel) | F.isnan(value) | (F.abs(value) == float("inf")), F.lit(False))
    usable = ~missing & ~unusable
    found = counts.groupBy(by, "variable").agg(
        F.sum("rows").alias("n"),
        F.sum(F.when(missing, F.col("rows")).otherwise(0)).alias("missing"),
        F.sum(F.when(unusable, F.col("rows")).otherwise(0)).alias("sentinels"),
        F.count_if(usable).alias("distinct_values"),
        F.min(F.when(usable, value)).alias("minimum"),
        F.max(F.when(usable, value)).alias("maximum"),
        F.min(F.when(usable, F.col("rows"))).alias("smallest_class"),
    )
    every = df.sparkSession.createDataFrame([(g, v) for g in groups for v in (*numbers, *labels)], f"{by} string, variable string")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return every.join(found, [by, "variable"], "left").select(
        by, "variable", *map(zero, ("n", "missing", "sentinels", "distinct_values")), "minimum", "maximum", "smallest_class"
    )
