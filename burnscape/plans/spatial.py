"""Spatial jobs on the cell table: the neighbour graph, Moran's I and Gower neighbours.

Cells are the distinct ``cell_id`` of the cell table (appended copies are
identical rows and count once).  The eight-nearest-neighbour graph uses the
stored ``x``, ``y`` (longitude and latitude in degrees); each
cell's edges weigh 1 / (number of its neighbours), so rows sum to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.functions.cleaning import nullify_sentinels
from burnscape.operators import neighbors
from burnscape.plans.observations import prepared_cells
from burnscape.session import materialize
from burnscape.sources import tables

GOWER_NUMERIC = ["tmax", "canopy_cover", "elevation_m"]
GOWER_CATEGORICAL = ["fuel_model_group", "vegetation_type_group"]


def distinct_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cell_id (copies are identical, so any copy will do)."""
    return tables.fire_cells(spark, data_dir).dropDuplicates(["cell_id"])


def neighbor_graph(cells: DataFrame, k: int = 8) -> DataFrame:
    """(cell_id, neighbor_id, rank, distance, weight) for the k nearest other cells."""
    edges = neighbors.spatial_neighbors(cells.select("cell_id", "x", "y"), "cell_id", "x", "y", k=k)
    return edges.select(
        "cell_id",
        F.col("neighbor_cell_id").alias("neighbor_id"),
        F.col("rank").cast("int").alias("rank"),
        "distance",
        "weight",
    )


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight nearest other cells of every cell, weighted equally."""
    return neighbor_graph(distinct_cells(spark, data_dir))


def morans_i(spark: SparkSession, data_dir: str, permutations: int = 999) -> DataFrame:
    """Moran's I of severity over the 8-NN graph of cells with a valid severity."""
    cells = materialize(
        distinct_cells(spark, data_dir).where(F.col("severity") != F.lit(-9999.0)).select("cell_id", "x", "y", "severity"),
        "moran-cells",
    )
    edges = neighbor_graph(cells).select("cell_id", F.col("neighbor_id").alias("neighbor_cell_id"), "weight")
    result = neighbors.morans_i(cells, edges, "cell_id", "severity", permutations=permutations)
    return result.select("moran_i", "p_value", "n")


def morans_i_by_fire(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Moran's I of severity within each held-out fire, over each pixel's 8 nearest pixels of the same fire."""
    finite = [~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("x", "y", "severity")]
    pixels = tables.fire_pixels(spark, data_dir).where(finite[0] & finite[1] & finite[2] & (F.col("severity") != -9999))
    pixels = materialize(pixels.select("fire", "pixel_id", "x", "y", "severity"), "moran-pixels")
    edges = neighbors.spatial_neighbors(pixels.drop("severity"), "pixel_id", "x", "y", k=k, by=["fire"])
    return neighbors.morans_i(pixels, edges, "pixel_id", "severity", by="fire").select("fire", "n", "moran_i", "p_value")


def regime_features(spark: SparkSession, data_dir: str, min_rows: int = 10) -> DataFrame:
    """Prepared distinct cells with the five regime variables complete, in fires of at least ``min_rows``.

    Sentinels, NaN and infinities become null first, then rows missing any of
    the five variables are dropped; fires left with fewer than ``min_rows``
    rows are dropped as a whole.
    """
    prepared = prepared_cells(tables.fire_cells(spark, data_dir), tables.vegetation_lookup(spark, data_dir))
    clean = nullify_sentinels(prepared.dropDuplicates(["cell_id"]))
    complete = clean.dropna(how="any", subset=GOWER_NUMERIC + GOWER_CATEGORICAL)
    sizes = complete.groupBy("fire").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    return complete.join(sizes.select("fire"), on="fire", how="left_semi")


_GRAPHS: dict[tuple[str, str, int], DataFrame] = {}


def stored_gower_graph(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The Gower k-NN table, computed once per session and data folder and stored.

    Regime discovery reads the same graph, so both jobs share one search.
    """
    key = (spark.sparkContext.applicationId, tables.data_version(spark, data_dir), k)
    if key not in _GRAPHS:
        rows = materialize(
            regime_features(spark, data_dir).select("fire", "cell_id", *GOWER_NUMERIC, *GOWER_CATEGORICAL), "gower-rows"
        )
        nn = neighbors.gower_knn(rows, "fire", "cell_id", GOWER_NUMERIC, GOWER_CATEGORICAL, k=k)
        out = nn.select("fire", "cell_id", F.col("neighbor_cell_id").alias("neighbor_id"), F.col("rank").cast("int").alias("rank"), "distance")
        _GRAPHS[key] = materialize(out, "gower-graph")
    return _GRAPHS[key]


def gower_knn(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per fire, each cell's ten nearest cells by Gower dissimilarity of the regime variables."""
    return stored_gower_graph(spark, data_dir, k)
