WITH r AS (
  SELECT raster_id, fire, x0 AS xmin, y0 - height * pixel_h AS ymin,
    CAST(ceil(width * pixel_w / 3000.0) AS BIGINT) AS nx, CAST(ceil(height * pixel_h / 3000.0) AS BIGINT) AS ny
  FROM raster_catalog WHERE layer = 'severity' AND width > 0 AND height > 0 AND pixel_w > 0 AND pixel_h > 0
),
grid AS (
  SELECT raster_id, fire, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
    xmin + 3000.0 * ix + 1500.0 AS cx, ymin + 3000.0 * iy + 1500.0 AS cy
  FROM r, range(0, nx) AS gx(ix), range(0, ny) AS gy(iy)
), pts AS (SELECT raster_id, ix, iy, cx, cy FROM grid),
req AS (
  SELECT p.*, l.layer FROM pts p, (VALUES ('fuel_model'), ('vegetation_type'), ('canopy_cover'), ('slope_deg'), ('aspect_deg'), ('elevation_m')) AS l(layer)
),
addr AS (
  SELECT q.*, c.nodata, c.tile_size,
    CAST(floor((c.y0 - q.cy) / c.pixel_h) AS BIGINT) AS prow, CAST(floor((q.cx - c.x0) / c.pixel_w) AS BIGINT) AS pcol,
    floor((c.y0 - q.cy) / c.pixel_h) >= 0 AND floor((c.y0 - q.cy) / c.pixel_h) < c.height
      AND floor((q.cx - c.x0) / c.pixel_w) >= 0 AND floor((q.cx - c.x0) / c.pixel_w) < c.width AS inside
  FROM req q LEFT JOIN raster_catalog c ON c.raster_id = 'lf_' || q.layer
),
vals AS (
  SELECT a.raster_id, a.ix, a.iy, a.layer,
    CASE WHEN a.inside THEN t."values"[(a.prow % a.tile_size) * a.tile_size + (a.pcol % a.tile_size) + 1] END AS v, a.nodata
  FROM addr a LEFT JOIN raster_tiles t
    ON a.inside AND t.raster_id = 'lf_' || a.layer AND t.tile_row = a.prow // a.tile_size AND t.tile_col = a.pcol // a.tile_size
),
clean AS (SELECT raster_id, ix, iy, layer, CASE WHEN v IS NULL OR isnan(v) OR v = nodata THEN NULL ELSE CAST(v AS INTEGER) END AS v FROM vals)
SELECT raster_id, ix, iy,
  max(CASE WHEN layer = 'fuel_model' THEN v END) AS fuel_model,
  max(CASE WHEN layer = 'vegetation_type' THEN v END) AS vegetation_type,
  max(CASE WHEN layer = 'canopy_cover' THEN v END) AS canopy_cover,
  max(CASE WHEN layer = 'slope_deg' THEN v END) AS slope_deg,
  max(CASE WHEN layer = 'aspect_deg' THEN v END) AS aspect_deg,
  max(CASE WHEN layer = 'elevation_m' THEN v END) AS elevation_m
FROM clean GROUP BY raster_id, ix, iy
