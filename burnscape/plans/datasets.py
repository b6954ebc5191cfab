"""Building the observation tables from rasters and treatment polygons.

* ``build_grid_dataset``: 3 km cells over every severity raster, with severity
  at the cell centre, fire-month climate at the centre's longitude/latitude,
  six landscape layers, and a treated flag for cells touched by any polygon.
* ``build_pixel_dataset``: every tenth valid severity pixel (thinned before any
  enrichment), with climate of a fixed month, landscape layers and a treated
  flag for pixels inside a polygon.

All fires are one plan with ``raster_id``/``fire`` in every key; there is no
per-fire loop.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnscape.functions.classes import fuel_model_group
from burnscape.functions.projection import from_albers
from burnscape.operators import polygon_joins, raster
from burnscape.operators.prepare import add_life_form
from burnscape.session import checkpoint_dir, materialize
from burnscape.sources import tables
from burnscape.sources.files import publish_csv, read_published_csv, write_csv

LANDSCAPE_LAYERS = ["fuel_model", "vegetation_type", "canopy_cover", "slope_deg", "aspect_deg", "elevation_m"]
CLIMATE_LAYERS = ["ppt", "tmax", "vpdmax"]
CELL_SIZE = 3000.0
HELD_OUT_MONTH = "202307"


def _inputs(spark: SparkSession, data_dir: str):
    return tables.raster_catalog(spark, data_dir), tables.raster_tiles(spark, data_dir)


def raster_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of every catalogued raster and the envelope of the severity rasters."""
    return raster.raster_extents(tables.raster_catalog(spark, data_dir))


def raster_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid severity pixel at its pixel centre."""
    return raster.raster_to_points(*_inputs(spark, data_dir))


def thin_valid_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tenth valid severity pixel per raster, row-major, first pixel kept."""
    return raster.thin_valid_pixels(*_inputs(spark, data_dir))


def make_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """3000 m cells over each severity raster's extent."""
    grid = raster.make_grid(tables.raster_catalog(spark, data_dir), CELL_SIZE)
    return grid.select("raster_id", "fire", "ix", "iy", "cell_xmin", "cell_ymin", "cell_xmax", "cell_ymax", "cx", "cy")


def _name_fields() -> Column:
    base = F.regexp_replace(F.substring_index(F.col("path"), "/", -1), r"_rdnbr\.tif$", "")
    return F.split(base, "_")


def ignition_date() -> Column:
    """The eight digits at the end of the file name's fire id, as text."""
    fire_id = F.try_element_at(F.filter(_name_fields(), lambda f: f.startswith("ca")), F.lit(1))
    return F.when(F.length(fire_id) >= 8, F.substring(fire_id, -8, 8))


def fire_months(catalog: DataFrame) -> DataFrame:
    """Ignition, pre-fire and post-fire months of each severity raster from its file name."""
    sev = catalog.where(F.col("layer") == F.lit("severity"))
    fields = _name_fields()
    n = F.size(fields)

    def month(date):
        return F.when(date.rlike(r"^[0-9]{8}$"), F.substring(date, 1, 6))

    pre = F.when(n >= 2, F.element_at(fields, -2))
    post = F.when(n >= 1, F.element_at(fields, -1))
    out = sev.select("raster_id", "fire", month(ignition_date()).alias("ignition_month"), month(pre).alias("prefire_month"), month(post).alias("postfire_month"))
    return out.withColumn("fire_month", F.col("prefire_month"))


def fire_month_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months of each severity raster read from its file name."""
    return fire_months(tables.raster_catalog(spark, data_dir))


def climate_rasters(catalog: DataFrame, months: DataFrame) -> DataFrame:
    """Per severity raster, the climate raster id of each layer for its fire month (null if absent)."""
    clim = catalog.where(F.col("layer").isin(*CLIMATE_LAYERS)).select("layer", "yyyymm", "raster_id")
    wide = clim.groupBy("yyyymm").pivot("layer", CLIMATE_LAYERS).agg(F.first("raster_id"))
    j = months.join(wide, months["fire_month"] == wide["yyyymm"], "left")
    return j.select(
        "raster_id", "fire", "fire_month", *[F.col(layer).alias(f"{layer}_raster") for layer in CLIMATE_LAYERS]
    )


def climate_month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ppt, tmax and vpdmax rasters of each fire's month."""
    cat = tables.raster_catalog(spark, data_dir)
    return climate_rasters(cat, fire_months(cat))


def cell_lonlat(grid: DataFrame) -> DataFrame:
    lon, lat = from_albers(F.col("cx"), F.col("cy"))
    return grid.select("raster_id", "ix", "iy", lon.alias("lon"), lat.alias("lat"))


def cell_centroids_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell centres converted from CONUS Albers to longitude and latitude."""
    return cell_lonlat(raster.make_grid(tables.raster_catalog(spark, data_dir), CELL_SIZE))


def severity_at_cells(grid: DataFrame, catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """Severity of the pixel containing each cell centre, with its row and column."""
    cat = raster.valid_catalog(catalog).select("raster_id", "x0", "y0", "pixel_w", "pixel_h", "width", "height", "tile_size", "nodata")
    g = grid.select("raster_id", "ix", "iy", "cx", "cy").join(cat, on="raster_id", how="inner")
    col = F.floor((F.col("cx") - F.col("x0")) / F.col("pixel_w")).cast("long")
    row = F.floor((F.col("y0") - F.col("cy")) / F.col("pixel_h")).cast("long")
    g = g.select("*", row.alias("row"), col.alias("col"))
    inside = (F.col("col") >= 0) & (F.col("col") < F.col("width")) & (F.col("row") >= 0) & (F.col("row") < F.col("height"))
    ts = F.col("tile_size")
    g = g.select(
        "raster_id", "ix", "iy", "row", "col", "nodata",
        F.when(inside, F.floor(F.col("row") / ts)).cast("int").alias("tile_row"),
        F.when(inside, F.floor(F.col("col") / ts)).cast("int").alias("tile_col"),
        F.when(inside, (F.col("row") % ts) * ts + (F.col("col") % ts) + 1).cast("int").alias("_idx"),
    )
    j = g.join(tiles, on=["raster_id", "tile_row", "tile_col"], how="left")
    v = F.try_element_at(F.col("values"), F.col("_idx"))
    v = F.when(v.isNotNull() & ~F.isnan(v) & (F.col("nodata").isNull() | (v != F.col("nodata"))), v)
    return j.select("raster_id", "ix", "iy", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"), v.alias("severity"))


def sample_severity_at_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity at every grid cell centre."""
    cat, tiles = _inputs(spark, data_dir)
    return severity_at_cells(raster.make_grid(cat, CELL_SIZE), cat, tiles)


def climate_at_cells(grid: DataFrame, catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """``grid`` with its centres' ``lon`` and ``lat`` and the climate there in the fire's month."""
    lon, lat = from_albers(F.col("cx"), F.col("cy"))
    months = fire_months(catalog).select("raster_id", "fire_month").dropDuplicates(["raster_id"])
    layers = catalog.where(F.col("layer").isin(*CLIMATE_LAYERS)).withColumns({"name": F.col("layer"), "fire_month": F.col("yyyymm")})
    cells = grid.join(months, "raster_id", "left").withColumns({"lon": lon, "lat": lat})
    return raster.sample_layers(cells, "lon", "lat", layers, CLIMATE_LAYERS, tiles, by=["fire_month"])


def sample_climate_at_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-month precipitation, temperature and VPD at each cell centre."""
    cat, tiles = _inputs(spark, data_dir)
    return climate_at_cells(raster.make_grid(cat, CELL_SIZE), cat, tiles).select("raster_id", "ix", "iy", *CLIMATE_LAYERS)


def landscape_at(points: DataFrame, x: str, y: str, catalog: DataFrame, tiles: DataFrame) -> DataFrame:
    """``points`` with the six landscape layers at (x, y)."""
    wanted = catalog.where(F.col("raster_id").isin([f"lf_{layer}" for layer in LANDSCAPE_LAYERS]))
    layers = wanted.withColumn("name", F.substring_index("raster_id", "lf_", -1))
    return raster.sample_layers(points, x, y, layers, LANDSCAPE_LAYERS, tiles, cast="int")


def sample_landscape_at_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six landscape layers at each cell centre."""
    cat, tiles = _inputs(spark, data_dir)
    return landscape_at(raster.make_grid(cat, CELL_SIZE), "cx", "cy", cat, tiles).select("raster_id", "ix", "iy", *LANDSCAPE_LAYERS)


def sample_landscape_at_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six landscape layers at each thinned held-out pixel."""
    cat, tiles = _inputs(spark, data_dir)
    return landscape_at(raster.thin_valid_pixels(cat, tiles), "x", "y", cat, tiles).select("raster_id", "row", "col", *LANDSCAPE_LAYERS)


def polygon_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box, rings and vertices of every treatment polygon part."""
    return polygon_joins.polygon_bounds(tables.treatment_polygons(spark, data_dir))


def clip_polygons(catalog: DataFrame, polys: DataFrame, bucket_size: float = 20000.0) -> DataFrame:
    ext = raster.raster_extents(catalog).where(F.col("layer") == F.lit("severity"))
    return polygon_joins.boxes_meet_polygons(ext, ["raster_id"], ["xmin", "ymin", "xmax", "ymax"], polys, bucket_size, pairs=True)


def clip_polygons_to_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment polygons that meet each severity raster's extent."""
    return clip_polygons(tables.raster_catalog(spark, data_dir), tables.treatment_polygons(spark, data_dir))


def cells_treated(grid: DataFrame, polys: DataFrame) -> DataFrame:
    """treated = 1 when the cell box, clamped to its raster's extent, meets any polygon."""
    boxes = grid.select(
        "raster_id",
        "ix",
        "iy",
        F.greatest(F.col("cell_xmin"), F.col("ext_xmin")).alias("bx0"),
        F.greatest(F.col("cell_ymin"), F.col("ext_ymin")).alias("by0"),
        F.least(F.col("cell_xmax"), F.col("ext_xmax")).alias("bx1"),
        F.least(F.col("cell_ymax"), F.col("ext_ymax")).alias("by1"),
    )
    hits = polygon_joins.boxes_meet_polygons(boxes, ["raster_id", "ix", "iy"], ["bx0", "by0", "bx1", "by1"], polys, CELL_SIZE)
    return hits.select("raster_id", "ix", "iy", F.col("hit").cast("int").alias("treated"))


def flag_cells_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells touched anywhere by a treatment polygon."""
    grid = raster.make_grid(tables.raster_catalog(spark, data_dir), CELL_SIZE)
    return cells_treated(grid, tables.treatment_polygons(spark, data_dir))


def points_treated(points: DataFrame, keys: list[str], polys: DataFrame) -> DataFrame:
    hits = polygon_joins.points_in_polygons(points, keys, "x", "y", polys)
    return hits.select(*keys, F.col("hit").cast("int").alias("treated"))


def flag_points_treated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thinned held-out pixels inside a treatment polygon."""
    cat, tiles = _inputs(spark, data_dir)
    px = raster.thin_valid_pixels(cat, tiles)
    return points_treated(px, ["raster_id", "row", "col"], tables.treatment_polygons(spark, data_dir))


def _groups(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return add_life_form(df.withColumn("fuel_model_group", fuel_model_group("fuel_model")), lookup)


GRID_COLUMNS = [
    "fire", "ix", "iy", "severity", "ppt", "tmax", "vpdmax", *LANDSCAPE_LAYERS, "treated", "x", "y",
    "fuel_model_group", "vegetation_type_group",
]


def grid_dataset(catalog: DataFrame, tiles: DataFrame, polys: DataFrame, lookup: DataFrame) -> DataFrame:
    grid = raster.make_grid(catalog, CELL_SIZE)
    keys = ["raster_id", "ix", "iy"]
    sampled = landscape_at(climate_at_cells(grid, catalog, tiles), "cx", "cy", catalog, tiles)
    out = sampled.withColumnsRenamed({"lon": "x", "lat": "y"})
    for part in (severity_at_cells(grid, catalog, tiles).select(*keys, "severity"), cells_treated(grid, polys)):
        out = out.join(part, on=keys, how="left")
    return _groups(out, lookup).select(*GRID_COLUMNS)


def build_grid_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3 km cell table of all severity rasters."""
    return grid_dataset(
        tables.raster_catalog(spark, data_dir),
        tables.raster_tiles(spark, data_dir),
        tables.treatment_polygons(spark, data_dir),
        tables.vegetation_lookup(spark, data_dir),
    )


PIXEL_COLUMNS = [
    "fire", "row", "col", "severity", "x", "y", "ppt", "tmax", "vpdmax", *LANDSCAPE_LAYERS, "treated",
    "fuel_model_group", "vegetation_type_group",
]


def pixel_dataset(catalog: DataFrame, tiles: DataFrame, polys: DataFrame, lookup: DataFrame, month: str = HELD_OUT_MONTH) -> DataFrame:
    keys = ["raster_id", "row", "col"]
    # Stored, as both the samples and the polygon search start from it.
    px = materialize(raster.thin_valid_pixels(catalog, tiles), "thinned")
    lon, lat = from_albers(F.col("x"), F.col("y"))
    climate = catalog.where(F.col("layer").isin(*CLIMATE_LAYERS) & (F.col("yyyymm") == F.lit(month))).withColumn("name", F.col("layer"))
    sampled = raster.sample_layers(px.withColumns({"lon": lon, "lat": lat}), "lon", "lat", climate, CLIMATE_LAYERS, tiles)
    out = landscape_at(sampled, "x", "y", catalog, tiles).join(points_treated(px, keys, polys), keys, "left")
    return _groups(out, lookup).select(*PIXEL_COLUMNS)


def build_pixel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thinned held-out pixel table with climate, landscape and treatment."""
    return pixel_dataset(
        tables.raster_catalog(spark, data_dir),
        tables.raster_tiles(spark, data_dir),
        tables.treatment_polygons(spark, data_dir),
        tables.vegetation_lookup(spark, data_dir),
    )


def write_grid_dataset(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Build the cell table and write it as headed CSV (rerun replaces the output)."""
    write_csv(build_grid_dataset(spark, data_dir), out_path)


def write_pixel_dataset(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Build the pixel table and write it as headed CSV (rerun replaces the output)."""
    write_csv(build_pixel_dataset(spark, data_dir), out_path)


def stored_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder under the checkpoint folder that holds a table built from ``data_dir``, the same in every run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/burnscape-{name}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}"


def stored_grid_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cell table, written as headed CSV in place of the last run's, and read back."""
    return _through_csv(build_grid_dataset(spark, data_dir), stored_table(spark, data_dir, "grid-dataset"))


def stored_pixel_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pixel table, written as headed CSV in place of the last run's, and read back."""
    return _through_csv(build_pixel_dataset(spark, data_dir), stored_table(spark, data_dir, "pixel-dataset"))


def _through_csv(df: DataFrame, folder: str) -> DataFrame:
    publish_csv(df, folder)
    return read_published_csv(df.sparkSession, folder, df.schema)
