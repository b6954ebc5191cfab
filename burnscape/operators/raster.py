"""Rasters stored as tiles: extents, pixels, thinning, grids and point sampling.

A raster is one ``raster_catalog`` row (north-up affine georeferencing: upper-
left corner ``x0, y0``, pixel size, width and height in pixels, square tiles of
``tile_size``) plus its ``raster_tiles`` rows, each a row-major array of
``tile_size^2`` values.  Pixel (row, col) lives in tile (row div ts, col div ts)
at index (row mod ts) * ts + (col mod ts).

Sampling never explodes a raster: points are turned into tile addresses and
equi-joined to the tiles on (raster_id, tile_row, tile_col), then the array is
indexed.  The catalog is one row per raster and joins as a small table.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most bytes of pixels whose tiles are sent to every executor.
BROADCAST_BYTES = 64 << 20

#: What two rasters share whose pixels lie on each other.
GRID = ["x0", "y0", "pixel_w", "pixel_h", "width", "height", "tile_size"]


def valid_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with a positive size, pixel size and tile size."""
    return catalog.where(
        (F.col("width") > 0)
        & (F.col("height") > 0)
        & (F.col("pixel_w") > 0)
        & (F.col("pixel_h") > 0)
        & (F.col("tile_size") > 0)
    )


def extent_cols() -> list[Column]:
    return [
        F.col("x0").alias("xmin"),
        (F.col("y0") - F.col("height").cast("double") * F.col("pixel_h")).alias("ymin"),
        (F.col("x0") + F.col("width").cast("double") * F.col("pixel_w")).alias("xmax"),
        F.col("y0").alias("ymax"),
    ]


def raster_extents(catalog: DataFrame, envelope_layer: str = "severity") -> DataFrame:
    """Bounds of every raster plus one envelope row over the ``envelope_layer`` rasters."""
    per = catalog.select("raster_id", "layer", "crs", *extent_cols())
    env = (
        per.where(F.col("layer") == F.lit(envelope_layer))
        .groupBy()
        .agg(
            F.first("crs", ignorenulls=True).alias("crs"),
            F.min("xmin").alias("xmin"),
            F.min("ymin").alias("ymin"),
            F.max("xmax").alias("xmax"),
            F.max("ymax").alias("ymax"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 0)
        .select(
            F.lit(None).cast("string").alias("raster_id"),
            F.lit(f"{envelope_layer}_envelope").alias("layer"),
            "crs",
            "xmin",
            "ymin",
            "xmax",
            "ymax",
        )
    )
    return per.unionByName(env)


def pixel_valid(v: Column, nodata: Column) -> Column:
    return v.isNotNull() & ~F.isnan(v) & (nodata.isNull() | (v != nodata))


def raster_to_points(catalog: DataFrame, tiles: DataFrame, layer: str = "severity", value_name: str = "severity") -> DataFrame:
    """Every valid pixel of the ``layer`` rasters at its pixel centre.

    Padding beyond width or height, nodata and NaN values never appear; a
    missing tile contributes no rows.
    """
    cat = valid_catalog(catalog).where(F.col("layer") == F.lit(layer)).select(
        "raster_id", "fire", "x0", "y0", "pixel_w", "pixel_h", "width", "height", "tile_size", "nodata"
    )
    t = tiles.join(cat, on="raster_id", how="inner")
    exploded = t.select("*", F.posexplode("values").alias("_pos", "_v")).drop("values")
    ts = F.col("tile_size")
    row = F.col("tile_row") * ts + F.floor(F.col("_pos") / ts).cast("int")
    col = F.col("tile_col") * ts + (F.col("_pos") % ts).cast("int")
    px = exploded.select("*", row.alias("row"), col.alias("col"))
    px = px.where((F.col("row") < F.col("height")) & (F.col("col") < F.col("width")) & pixel_valid(F.col("_v"), F.col("nodata")))
    return px.select(
        "raster_id",
        "fire",
        F.col("row").cast("int").alias("row"),
        F.col("col").cast("int").alias("col"),
        (F.col("x0") + (F.col("col") + F.lit(0.5)) * F.col("pixel_w")).alias("x"),
        (F.col("y0") - (F.col("row") + F.lit(0.5)) * F.col("pixel_h")).alias("y"),
        F.col("_v").alias(value_name),
    )


def thin_valid_pixels(
    catalog: DataFrame, tiles: DataFrame, every: int = 10, layer: str = "severity", value_name: str = "severity"
) -> DataFrame:
    """Every ``every``-th valid pixel per raster in row-major order, starting with the first.

    The row-major number of a valid pixel is computed at tile-line level, never
    by ranking pixels: for every line of every tile (one raster row inside one
    tile column) the valid pixels are counted from the array; running sums over
    raster rows and, within a row, over tile columns give each line's offset.
    A pixel's number is its line offset plus its place among the line's valid
    pixels, so each line is read once where the tile sits and only kept pixels
    are produced.
    """
    cat = valid_catalog(catalog).where(F.col("layer") == F.lit(layer)).select(
        "raster_id", "fire", "x0", "y0", "pixel_w", "pixel_h", "width", "height", "tile_size", "nodata"
    )
    t = tiles.join(cat, on="raster_id", how="inner")
    ts = F.col("tile_size")
    # Columns of this tile that lie inside the raster.
    ncols = F.least(ts, F.col("width") - F.col("tile_col") * ts)

    def valid(v: Column) -> Column:
        return pixel_valid(v, F.col("nodata"))

    lines = t.select(
        "raster_id",
        "tile_row",
        "tile_col",
        "tile_size",
        "height",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), ts - 1),
                lambda r: F.size(F.filter(F.slice(F.col("values"), r * ts + 1, F.greatest(ncols, F.lit(0))), valid)),
            )
        ).alias("line", "cnt"),
    )
    lines = lines.withColumn("row", F.col("tile_row") * ts + F.col("line")).where(F.col("row") < F.col("height"))
    per_row = lines.groupBy("raster_id", "row").agg(F.sum("cnt").alias("_rc"))
    # Rows of one raster; each row is one small record, so this window holds height rows.
    row_off = per_row.select(
        "raster_id",
        "row",
        F.coalesce(
            F.sum("_rc").over(Window.partitionBy("raster_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_roff"),
    )
    seg = lines.select(
        "raster_id",
        "tile_row",
        "tile_col",
        "line",
        "row",
        F.coalesce(
            F.sum("cnt").over(
                Window.partitionBy("raster_id", "row").orderBy("tile_col").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_soff"),
    )
    offs = seg.join(row_off, on=["raster_id", "row"], how="inner").select(
        "raster_id", "tile_row", "tile_col", "line", (F.col("_soff") + F.col("_roff")).alias("_off")
    )
    per_tile = offs.groupBy("raster_id", "tile_row", "tile_col").agg(F.collect_list(F.struct("line", "_off")).alias("_lines"))
    tt = t.join(per_tile, on=["raster_id", "tile_row", "tile_col"], how="inner")

    def kept(line: Column) -> Column:
        cells = F.transform(
            F.slice("values", line["line"] * ts + 1, F.greatest(ncols, F.lit(0))), lambda v, c: F.struct(c.alias("col"), v.alias("v"))
        )
        counted = F.filter(cells, lambda s: valid(s["v"]))
        picked = F.filter(counted, lambda s, i: (line["_off"] + i) % every == 0)
        return F.transform(
            picked,
            lambda s, i: F.struct(
                (F.col("tile_row") * ts + line["line"]).alias("row"),
                (F.col("tile_col") * ts + s["col"]).alias("col"),
                s["v"].alias("v"),
                (F.ceil(line["_off"] / every) + i).alias("seq"),
            ),
        )

    px = tt.select("raster_id", "fire", "x0", "y0", "pixel_w", "pixel_h", F.explode(F.flatten(F.transform("_lines", kept))).alias("p"))
    return px.select(
        "raster_id",
        "fire",
        F.col("p.row").cast("int").alias("row"),
        F.col("p.col").cast("int").alias("col"),
        F.col("p.seq").cast("long").alias("seq"),
        (F.col("x0") + (F.col("p.col") + F.lit(0.5)) * F.col("pixel_w")).alias("x"),
        (F.col("y0") - (F.col("p.row") + F.lit(0.5)) * F.col("pixel_h")).alias("y"),
        F.col("p.v").alias(value_name),
    )


def make_grid(catalog: DataFrame, cell_size: float = 3000.0, layer: str = "severity") -> DataFrame:
    """Square cells over each ``layer`` raster's extent, laid from its lower-left corner.

    The last row and column may overhang the extent; a zero-size extent gives
    no cells.  Columns are exploded first and spread over tasks before rows
    are exploded, so a large extent is not generated in one task.
    """
    cat = valid_catalog(catalog).where(F.col("layer") == F.lit(layer)).select("raster_id", "fire", *extent_cols())
    size = F.lit(float(cell_size))
    nx = F.ceil((F.col("xmax") - F.col("xmin")) / size).cast("int")
    ny = F.ceil((F.col("ymax") - F.col("ymin")) / size).cast("int")
    cat = cat.select("*", nx.alias("_nx"), ny.alias("_ny")).where((F.col("_nx") > 0) & (F.col("_ny") > 0))
    cols = cat.select("*", F.explode(F.sequence(F.lit(0), F.col("_nx") - 1)).alias("ix")).repartition("raster_id", "ix")
    cells = cols.select("*", F.explode(F.sequence(F.lit(0), F.col("_ny") - 1)).alias("iy"))
    xmin = F.col("xmin") + size * F.col("ix")
    ymin = F.col("ymin") + size * F.col("iy")
    return cells.select(
        "raster_id",
        "fire",
        F.col("ix").cast("int").alias("ix"),
        F.col("iy").cast("int").alias("iy"),
        xmin.alias("cell_xmin"),
        ymin.alias("cell_ymin"),
        (xmin + size).alias("cell_xmax"),
        (ymin + size).alias("cell_ymax"),
        (xmin + size / 2).alias("cx"),
        (ymin + size / 2).alias("cy"),
        F.col("xmin").alias("ext_xmin"),
        F.col("ymin").alias("ext_ymin"),
        F.col("xmax").alias("ext_xmax"),
        F.col("ymax").alias("ext_ymax"),
    )


def sample_raster(
    points: DataFrame, x_col: str, y_col: str, raster_id: str, name: str, catalog: DataFrame, tiles: DataFrame
) -> DataFrame:
    """``points`` with ``name``, the value of one raster's pixel at (x, y), null where it has none.

    The raster's single catalog row becomes literals, so points go straight to their tile.
    Tiles of a raster whose full size is under ``BROADCAST_BYTES`` are broadcast, and the
    points stay where they are.
    """
    geo = valid_catalog(catalog).where(F.col("raster_id") == raster_id).first()
    if geo is None:
        return points.withColumn(name, F.lit(None).cast("double"))
    col = F.floor((F.col(x_col) - F.lit(geo.x0)) / F.lit(geo.pixel_w))
    row = F.floor((F.lit(geo.y0) - F.col(y_col)) / F.lit(geo.pixel_h))
    inside = col.between(0, geo.width - 1) & row.between(0, geo.height - 1)
    size = geo.tile_size
    asked = points.select(
        "*",
        F.when(inside, F.floor(row / size)).cast("int").alias("_tile_row"),
        F.when(inside, F.floor(col / size)).cast("int").alias("_tile_col"),
        ((row % size) * size + col % size + 1).cast("int").alias("_at"),
    )
    stored = tiles.where(F.col("raster_id") == raster_id).select(
        F.col("tile_row").alias("_tile_row"), F.col("tile_col").alias("_tile_col"), F.col("values").alias("_values")
    )
    if geo.width * geo.height * 8 <= BROADCAST_BYTES:
        stored = F.broadcast(stored)
    value = F.try_element_at("_values", F.col("_at"))
    found = F.when(pixel_valid(value, F.lit(geo.nodata)), value).alias(name)
    return asked.join(stored, ["_tile_row", "_tile_col"], "left").select(*points.columns, found)


def sample_layers(
    points: DataFrame,
    x_col: str,
    y_col: str,
    layers: DataFrame,
    names: Sequence[str],
    tiles: DataFrame,
    by: Sequence[str] = (),
    cast: str = "double",
) -> DataFrame:
    """``points`` with one column per name: the value of that layer's pixel at (x, y).

    ``layers`` holds catalog rows with their output ``name`` and the ``by`` columns, shared
    with ``points``, that choose among several rasters of a layer, such as a month.  Values are
    null outside the raster, where no tile is stored, and for nodata and NaN.

    Layers on the same grid are read through one address, by which points are dealt to tasks
    once, so they are neither copied per layer nor joined back.  Tiles are broadcast if all
    rasters of their layer stay under ``BROADCAST_BYTES``.
    """
    layers = valid_catalog(layers)
    stored = layers.groupBy(*GRID, "name").agg(F.collect_set("raster_id").alias("ids")).orderBy(*GRID, "name").collect()
    kept = [c for c in points.columns if c not in names]
    out = points.select(*kept, *[F.lit(None).cast("double").alias(n) for n in names])
    address = ["_tile_row", "_tile_col"]
    for grid, same in itertools.groupby(stored, key=lambda r: r[: len(GRID)]):
        x0, y0, pixel_w, pixel_h, width, height, size = grid
        col = F.floor((F.col(x_col) - F.lit(x0)) / F.lit(pixel_w))
        row = F.floor((F.lit(y0) - F.col(y_col)) / F.lit(pixel_h))
        inside = col.between(0, width - 1) & row.between(0, height - 1)
        out = out.select(
            "*",
            F.when(inside, F.floor(row / size)).cast("int").alias("_tile_row"),
            F.when(inside, F.floor(col / size)).cast("int").alias("_tile_col"),
            ((row % size) * size + col % size + 1).cast("int").alias("_at"),
        )
        for layer in same:
            chosen = layers.where((F.col("name") == layer.name) & F.col("raster_id").isin(layer.ids))
            # One raster for each choice, so that points never multiply.
            chosen = chosen.groupBy(*by).agg(F.min(F.struct("raster_id", F.col("nodata").alias("_nodata"))).alias("_r")).select(*by, "_r.*")
            tile = tiles.where(F.col("raster_id").isin(layer.ids)).join(F.broadcast(chosen), "raster_id").select(
                *by, F.col("tile_row").alias("_tile_row"), F.col("tile_col").alias("_tile_col"), F.col("values").alias("_values"), "_nodata"
            )
            if len(layer.ids) * width * height * 8 <= BROADCAST_BYTES:
                tile = F.broadcast(tile)
            value = F.try_element_at("_values", F.col("_at"))
            found = F.coalesce(F.col(layer.name), F.when(pixel_valid(value, F.col("_nodata")), value))
            out = out.join(tile, [*by, *address], "left").withColumn(layer.name, found).drop("_values", "_nodata")
        out = out.drop(*address, "_at")
    return out.select(*kept, *[F.col(n).cast(cast).alias(n) for n in names])
