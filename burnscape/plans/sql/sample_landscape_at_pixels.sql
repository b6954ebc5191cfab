WITH c AS (SELECT * FROM raster_catalog WHERE layer = 'severity' AND width > 0 AND height > 0 AND pixel_w > 0 AND pixel_h > 0 AND tile_size > 0),
px AS (
  SELECT t.raster_id, c.fire, c.x0, c.y0, c.pixel_w, c.pixel_h, c.width, c.height, c.nodata,
    t.tile_row * c.tile_size + (g.i // c.tile_size) AS row, t.tile_col * c.tile_size + (g.i % c.tile_size) AS col,
    t."values"[g.i + 1] AS v
  FROM raster_tiles t JOIN c USING (raster_id), LATERAL (SELECT unnest(range(len(t."values"))) AS i) AS g
)
, valid AS (
  SELECT raster_id, fire, row, col, x0 + (col + 0.5) * pixel_w AS x, y0 - (row + 0.5) * pixel_h AS y, v AS severity,
    row_number() OVER (PARTITION BY raster_id ORDER BY row, col) - 1 AS num
  FROM px
  WHERE row < height AND col < width AND v IS NOT NULL AND NOT isnan(v) AND (nodata IS NULL OR v <> nodata)
), pts AS (SELECT raster_id, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, x, y FROM valid WHERE num % 10 = 0),
req AS (
  SELECT p.*, l.layer FROM pts p, (VALUES ('fuel_model'), ('vegetation_type'), ('canopy_cover'), ('slope_deg'), ('aspect_deg'), ('elevation_m')) AS l(layer)
),
addr AS (
  SELECT q.*, c.nodata, c.tile_size,
    CAST(floor((c.y0 - q.y) / c.pixel_h) AS BIGINT) AS prow, CAST(floor((q.x - c.x0) / c.pixel_w) AS BIGINT) AS pcol,
    floor((c.y0 - q.y) / c.pixel_h) >= 0 AND floor((c.y0 - q.y) / c.pixel_h) < c.height
      AND floor((q.x - c.x0) / c.pixel_w) >= 0 AND floor((q.x - c.x0) / c.pixel_w) < c.width AS inside
  FROM req q LEFT JOIN raster_catalog c ON c.raster_id = 'lf_' || q.layer
),
vals AS (
  SELECT a.raster_id, a.row, a.col, a.layer,
    CASE WHEN a.inside THEN t."values"[(a.prow % a.tile_size) * a.tile_size + (a.pcol % a.tile_size) + 1] END AS v, a.nodata
  FROM addr a LEFT JOIN raster_tiles t
    ON a.inside AND t.raster_id = 'lf_' || a.layer AND t.tile_row = a.prow // a.tile_size AND t.tile_col = a.pcol // a.tile_size
),
clean AS (SELECT raster_id, row, col, layer, CASE WHEN v IS NULL OR isnan(v) OR v = nodata THEN NULL ELSE CAST(v AS INTEGER) END AS v FROM vals)
SELECT raster_id, row, col,
  max(CASE WHEN layer = 'fuel_model' THEN v END) AS fuel_model,
  max(CASE WHEN layer = 'vegetation_type' THEN v END) AS vegetation_type,
  max(CASE WHEN layer = 'canopy_cover' THEN v END) AS canopy_cover,
  max(CASE WHEN layer = 'slope_deg' THEN v END) AS slope_deg,
  max(CASE WHEN layer = 'aspect_deg' THEN v END) AS aspect_deg,
  max(CASE WHEN layer = 'elevation_m' THEN v END) AS elevation_m
FROM clean GROUP BY raster_id, row, col
