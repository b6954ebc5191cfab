WITH c AS (SELECT * FROM raster_catalog WHERE layer = 'severity' AND width > 0 AND height > 0 AND pixel_w > 0 AND pixel_h > 0 AND tile_size > 0),
px AS (
  SELECT t.raster_id, c.fire, c.x0, c.y0, c.pixel_w, c.pixel_h, c.width, c.height, c.nodata,
    t.tile_row * c.tile_size + (g.i // c.tile_size) AS row, t.tile_col * c.tile_size + (g.i % c.tile_size) AS col,
    t."values"[g.i + 1] AS v
  FROM raster_tiles t JOIN c USING (raster_id), LATERAL (SELECT unnest(range(len(t."values"))) AS i) AS g
)
SELECT raster_id, fire, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col,
  x0 + (col + 0.5) * pixel_w AS x, y0 - (row + 0.5) * pixel_h AS y, v AS severity
FROM px
WHERE row < height AND col < width AND v IS NOT NULL AND NOT isnan(v) AND (nodata IS NULL OR v <> nodata)
