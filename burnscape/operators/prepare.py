"""Cleaning and classification of the observation tables.

``prepare`` is the analysis input: add fuel groups and vegetation life forms,
trim each fire's severity outliers strictly inside its 1% and 99% quantiles,
classify severity, then drop incomplete rows.  The per-fire quantiles are one
row per fire and are stored first, so Spark knows their size when it plans the
join back and broadcasts them; the full rows are not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.functions.classes import fuel_model_group, severity_binary, severity_class
from burnscape.operators.ranks import exact_quantiles
from burnscape.session import materialize


def latest_lookup(lookup: DataFrame, key: str = "value", label: str = "evt_lf", order: str = "seq") -> DataFrame:
    """One row per code: the label of the row with the largest ``order`` (later rows replace earlier)."""
    return lookup.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(label, order).alias(label))


def add_fuel_group(df: DataFrame, code_col: str = "fuel_model", out_col: str = "fuel_model_group") -> DataFrame:
    return df.withColumn(out_col, fuel_model_group(code_col))


def add_life_form(
    df: DataFrame,
    lookup: DataFrame,
    code_col: str = "vegetation_type",
    out_col: str = "vegetation_type_group",
) -> DataFrame:
    """Left-join the life form of each code; unmatched or null codes give null, rows never multiply."""
    lk = latest_lookup(lookup).select(F.col("value").alias("_code"), F.col("evt_lf").alias(out_col))
    return df.join(lk, df[code_col] == lk["_code"], "left").drop("_code")


def add_groups(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return add_life_form(add_fuel_group(df), lookup)


def trim_bounds(df: DataFrame, by: str = "fire", value_col: str = "severity", low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Per group, the ``low`` and ``high`` quantiles (type 7) of ``value_col`` over all its rows."""
    return exact_quantiles(df, value_col, [low, high], names=["_lo", "_hi"], by=by).drop("n")


def trim_outliers(df: DataFrame, by: str = "fire", value_col: str = "severity", low: float = 0.01, high: float = 0.99) -> DataFrame:
    """Keep rows strictly between their group's ``low`` and ``high`` quantiles."""
    bounds = materialize(trim_bounds(df, by, value_col, low, high), "trim-bounds")
    v = F.col(value_col)
    kept = df.join(bounds, on=by, how="inner").where((v > F.col("_lo")) & (v < F.col("_hi")))
    return kept.select(*df.columns)


def classify(df: DataFrame, value_col: str = "severity") -> DataFrame:
    return df.withColumn("severity_class", severity_class(value_col))


def prepare(
    df: DataFrame,
    lookup: DataFrame,
    by: str = "fire",
    value_col: str = "severity",
    complete_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Trim, classify, then drop rows with a null in any column; add ``severity_binary``.

    Sentinel values such as -9999, and NaN, are not nulls and stay.  Row multiplicity is
    kept (repeated rows stay repeated).
    """
    base = add_groups(df, lookup)
    trimmed = classify(trim_outliers(base, by, value_col))
    cols = list(complete_cols) if complete_cols is not None else trimmed.columns
    complete = trimmed
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    return complete.withColumn("severity_binary", severity_binary(value_col))


def prepare_report(df: DataFrame, lookup: DataFrame, by: str = "fire", value_col: str = "severity") -> DataFrame:
    """Per group: rows in, rows removed by the trim and rows dropped as incomplete."""
    base = add_groups(df, lookup)
    bounds = trim_bounds(base, by, value_col)
    v = F.col(value_col)
    flagged = base.join(bounds, on=by, how="inner").withColumn("_kept", (v > F.col("_lo")) & (v < F.col("_hi")))
    flagged = classify(flagged)
    data_cols = [c for c in flagged.columns if c not in ("_lo", "_hi", "_kept")]
    complete = F.lit(True)
    for c in data_cols:
        complete = complete & F.col(c).isNotNull()
    return flagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.sum(F.when(~F.col("_kept"), 1).otherwise(0)).cast("long").alias("rows_trimmed"),
        F.sum(F.when(F.col("_kept") & ~complete, 1).otherwise(0)).cast("long").alias("rows_dropped"),
        F.sum(F.when(F.col("_kept") & complete, 1).otherwise(0)).cast("long").alias("rows_out"),
    )
