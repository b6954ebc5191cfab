"""Small rasters as catalog and tile tables."""

import numpy as np

from burnscape.sources.tables import RASTER_CATALOG, RASTER_TILES

NODATA = -9999.0


def raster_tables(spark, grids, tile, **more):
    """Catalog and tiles of rasters given as {raster_id: (layer, grid)}, 30 m pixels from (0, 0) down."""
    catalog, tiles = [], []
    for name, (layer, grid) in grids.items():
        height, width = grid.shape
        row = dict(
            raster_id=name, layer=layer, fire=name if layer == "severity" else None, yyyymm=None, path="a", crs="m", x0=0.0, y0=0.0,
            pixel_w=30.0, pixel_h=30.0, width=width, height=height, tile_size=tile, nodata=NODATA,
        )
        row.update(more.get(name, {}))
        catalog.append(tuple(row[f.name] for f in RASTER_CATALOG.fields))
        padded = np.pad(grid, ((0, -height % tile), (0, -width % tile)), constant_values=NODATA)
        for r in range(0, height, tile):
            for c in range(0, width, tile):
                values = [float(v) for v in padded[r : r + tile, c : c + tile].ravel()]
                cells = dict(raster_id=name, tile_row=r // tile, tile_col=c // tile, values=values)
                tiles.append(tuple(cells[f.name] for f in RASTER_TILES.fields))
    return spark.createDataFrame(catalog, RASTER_CATALOG), spark.createDataFrame(tiles, RASTER_TILES)
