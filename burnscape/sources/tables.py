"""Readers for the study tables with explicit schemas.

Every reader takes the folder that holds the tables; nothing here names a data
location of its own.  Reading with an explicit schema keeps column types stable
across files and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

RASTER_CATALOG = T.StructType(
    [
        T.StructField("raster_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("fire", T.StringType()),
        T.StructField("yyyymm", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("crs", T.StringType()),
        T.StructField("x0", T.DoubleType()),
        T.StructField("y0", T.DoubleType()),
        T.StructField("pixel_w", T.DoubleType()),
        T.StructField("pixel_h", T.DoubleType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("tile_size", T.IntegerType()),
        T.StructField("nodata", T.DoubleType()),
    ]
)

RASTER_TILES = T.StructType(
    [
        T.StructField("raster_id", T.StringType()),
        T.StructField("tile_row", T.IntegerType()),
        T.StructField("tile_col", T.IntegerType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

TREATMENT_POLYGONS = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("treatment_type", T.StringType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("crs", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
        T.StructField("notes", T.StringType()),
    ]
)

VEGETATION_LOOKUP = T.StructType(
    [
        T.StructField("value", T.IntegerType()),
        T.StructField("evt_lf", T.StringType()),
        T.StructField("evt_name", T.StringType()),
        T.StructField("seq", T.LongType()),
    ]
)

REGIME_TREATMENTS = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

_OBS_TAIL = [
    T.StructField("ppt", T.DoubleType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("vpdmax", T.DoubleType()),
    T.StructField("fuel_model", T.IntegerType()),
    T.StructField("vegetation_type", T.IntegerType()),
    T.StructField("canopy_cover", T.IntegerType()),
    T.StructField("slope_deg", T.IntegerType()),
    T.StructField("aspect_deg", T.IntegerType()),
    T.StructField("elevation_m", T.IntegerType()),
    T.StructField("treated", T.IntegerType()),
]

FIRE_CELLS = T.StructType(
    [T.StructField("cell_id", T.LongType()), T.StructField("severity", T.DoubleType())]
    + _OBS_TAIL
    + [
        T.StructField("fire", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
    ]
)

FIRE_PIXELS = T.StructType(
    [
        T.StructField("pixel_id", T.LongType()),
        T.StructField("severity", T.DoubleType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("fire", T.StringType()),
    ]
    + _OBS_TAIL
)

SCHEMAS = {
    "raster_catalog": RASTER_CATALOG,
    "raster_tiles": RASTER_TILES,
    "treatment_polygons": TREATMENT_POLYGONS,
    "vegetation_lookup": VEGETATION_LOOKUP,
    "regime_treatments": REGIME_TREATMENTS,
    "fire_cells": FIRE_CELLS,
    "fire_pixels": FIRE_PIXELS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one study table as Parquet with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def data_version(spark: SparkSession, data_dir: str) -> str:
    """Folder, file count, bytes and latest change of the observation tables: a key for stored results."""
    paths = [table_path(data_dir, name) for name in ("fire_cells", "fire_pixels", "vegetation_lookup")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime").cast("double")).first()
    return "|".join(map(str, (data_dir, *found)))


def fire_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_cells")


def fire_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_pixels")


def raster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raster_catalog")


def raster_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raster_tiles")


def treatment_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "treatment_polygons")


def vegetation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vegetation_lookup")


def regime_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "regime_treatments")
