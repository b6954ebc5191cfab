"""Connected patches of high pixels in tiled rasters.

Pixels touch when they share an edge or a corner.  Each tile is labelled where it sits,
which leaves one row per piece of a patch and tile; only pixels on tile rims then meet
their neighbours in other tiles through an equi-join, and the linked pieces are grouped
as connected components.  A patch of any size is spread over its tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnscape.operators.components import connected_components
from burnscape.operators.raster import pixel_valid, valid_catalog
from burnscape.session import materialize

PIECES = (
    "raster_id string, piece string, first_row int, first_col int, pixels long, total double, "
    "rim array<struct<row: int, col: int>>"
)


def label_pieces(high: np.ndarray) -> np.ndarray:
    """Label each true cell of a grid with the row-major position of its piece's first cell.

    Every pass takes the smallest label around a cell and then that cell's own label, so
    long winding pieces settle in few passes.  False cells get the grid's size.
    """
    rows, cols = high.shape
    label = np.where(high, np.arange(high.size).reshape(high.shape), high.size)
    while True:
        padded = np.pad(label, 1, constant_values=high.size)
        near = np.min([padded[r : r + rows, c : c + cols] for r in range(3) for c in range(3)], axis=0)
        near = np.where(high, near, high.size)
        near = np.append(near, high.size)[near]
        if (near == label).all():
            return label
        label = near


def _pieces_of_tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for tile in batch.itertuples():
            size, top, left = tile.tile_size, tile.tile_row * tile.tile_size, tile.tile_col * tile.tile_size
            grid = np.full(size * size, np.nan)
            grid[: len(tile.high)] = tile.high[: size * size]
            grid = grid.reshape(size, size)[: max(tile.height - top, 0), : max(tile.width - left, 0)]
            label = label_pieces(~np.isnan(grid))
            for first in np.unique(label[label < grid.size]):
                row, col = np.nonzero(label == first)
                rim = (row == 0) | (row == size - 1) | (col == 0) | (col == size - 1)
                found.append(
                    (
                        tile.raster_id,
                        f"{tile.raster_id}:{top + row[0]}:{left + col[0]}",
                        top + row[0],
                        left + col[0],
                        len(row),
                        grid[row, col].sum(),
                        [{"row": int(r), "col": int(c)} for r, c in zip(top + row[rim], left + col[rim])],
                    )
                )
        yield pd.DataFrame(found, columns=["raster_id", "piece", "first_row", "first_col", "pixels", "total", "rim"])


def high_patches(catalog: DataFrame, tiles: DataFrame, above: float, layer: str = "severity") -> DataFrame:
    """One row per patch of pixels over ``above`` in the ``layer`` rasters.

    Returns raster_id, fire, the patch's first pixel in row-major order, its pixel count,
    area in hectares and mean value.  Missing tiles, nodata and NaN separate patches, tile
    borders do not; patches stay within one raster.
    """
    rasters = valid_catalog(catalog).where(F.col("layer") == layer).select(
        "raster_id", "fire", "pixel_w", "pixel_h", "width", "height", "tile_size", "nodata"
    )
    high = F.transform("values", lambda v: F.when(pixel_valid(v, F.col("nodata")) & (v > above), v).otherwise(float("nan")))
    marked = (
        tiles.join(rasters, "raster_id")
        .select("raster_id", "tile_row", "tile_col", "tile_size", "width", "height", high.alias("high"))
        .where(F.exists("high", lambda v: ~F.isnan(v)))
    )
    pieces = materialize(marked.mapInPandas(_pieces_of_tiles, PIECES), "patch-pieces")

    rim = pieces.select("raster_id", "piece", F.explode("rim").alias("at")).select("raster_id", "piece", "at.row", "at.col")
    ahead = F.array(*[F.struct(F.lit(r).alias("down"), F.lit(c).alias("right")) for r, c in ((0, 1), (1, -1), (1, 0), (1, 1))])
    reach = rim.select("raster_id", F.col("piece").alias("a"), "row", "col", F.explode(ahead).alias("to")).select(
        "raster_id", "a", (F.col("row") + F.col("to.down")).alias("row"), (F.col("col") + F.col("to.right")).alias("col")
    )
    links = reach.join(rim.withColumnRenamed("piece", "b"), ["raster_id", "row", "col"]).where("a != b").select("a", "b")
    groups = connected_components(links).withColumnRenamed("node", "piece")

    patches = (
        pieces.drop("rim")
        .join(groups, "piece", "left")
        .groupBy("raster_id", F.coalesce("root", "piece").alias("patch"))
        .agg(
            F.min(F.struct("first_row", "first_col")).alias("first"),
            F.sum("pixels").alias("pixels"),
            F.sum("total").alias("total"),
        )
    )
    return patches.join(rasters, "raster_id").select(
        "raster_id",
        "fire",
        "first.first_row",
        "first.first_col",
        "pixels",
        (F.col("pixels") * F.col("pixel_w") * F.col("pixel_h") / 10000).alias("area_ha"),
        (F.col("total") / F.col("pixels")).alias("mean_severity"),
    )
