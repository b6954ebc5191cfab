"""Hypothesis tests: differences in severity between fires, factors and treatment.

The by-fire tests, tiering, Spearman and least squares use the untrimmed cell
table (sentinels included as ordinary values); the factor
and treatment tests use the prepared cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.operators import stats, summaries, tiers
from burnscape.plans.observations import stored_observations
from burnscape.session import materialize
from burnscape.sources import tables


def kruskal_wallis_by_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does severity differ between fires? Kruskal-Wallis on the untrimmed cells."""
    return stats.kruskal_wallis(tables.fire_cells(spark, data_dir), "severity", "fire")


def dunn_test_by_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Dunn tests between fires with Holm adjustment."""
    return stats.dunn_test(tables.fire_cells(spark, data_dir), "severity", "fire")


def wilcoxon_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated against untreated prepared cells, two-sided rank-sum test."""
    return stats.wilcoxon_rank_sum(stored_observations(spark, data_dir), "severity", "treated", 0, 1)


def spearman_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of severity with elevation and with maximum VPD."""
    cells = tables.fire_cells(spark, data_dir)
    parts = [stats.spearman(cells, "severity", v).withColumn("variable", F.lit(v)) for v in ("elevation_m", "vpdmax")]
    return parts[0].unionByName(parts[1]).select("variable", "rho", "s", "p_value", "n")


def ols_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of severity on elevation and maximum VPD."""
    return stats.ols_two(tables.fire_cells(spark, data_dir), "severity", "elevation_m", "vpdmax")


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trends of severity against elevation and against maximum VPD."""
    return stats.linear_trend(tables.fire_cells(spark, data_dir), "severity", ["elevation_m", "vpdmax"])


def shapiro_wilk_by_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normality of severity within each fire (Royston's Shapiro-Wilk)."""
    return stats.shapiro_wilk(tables.fire_cells(spark, data_dir), "severity", "fire")


def anderson_darling_by_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anderson-Darling normality of severity within each fire."""
    return stats.anderson_darling(tables.fire_cells(spark, data_dir), "severity", "fire")


def fire_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.group_medians(tables.fire_cells(spark, data_dir))


def tier_groups(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three severity tiers of fires by complete linkage of their medians."""
    return tiers.tier_groups(fire_medians_table(spark, data_dir), k)


def tier_elbow(spark: SparkSession, data_dir: str, k_max: int = 9) -> DataFrame:
    """Within-tier sum of squares for one to nine tiers."""
    return tiers.tier_elbow(fire_medians_table(spark, data_dir), k_max)


def kruskal_wallis_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis of prepared severity across life forms, fuel groups and fire tiers."""
    prepared = stored_observations(spark, data_dir)
    tier = materialize(tier_groups(spark, data_dir), "tiers").select("fire", "tier")
    with_tier = prepared.join(tier, on="fire", how="left").withColumn("tier", F.col("tier").cast("string"))
    parts = []
    for factor in ("vegetation_type_group", "fuel_model_group", "tier"):
        parts.append(stats.kruskal_wallis(with_tier, "severity", factor).withColumn("factor", F.lit(factor)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("factor", "statistic", "df", "p_value", "n")
