WITH r AS (
  SELECT raster_id, fire, x0 AS xmin, y0 - height * pixel_h AS ymin,
    CAST(ceil(width * pixel_w / 3000.0) AS BIGINT) AS nx, CAST(ceil(height * pixel_h / 3000.0) AS BIGINT) AS ny
  FROM raster_catalog WHERE layer = 'severity' AND width > 0 AND height > 0 AND pixel_w > 0 AND pixel_h > 0
)
SELECT raster_id, fire, CAST(ix AS INTEGER) AS ix, CAST(iy AS INTEGER) AS iy,
  xmin + 3000.0 * ix AS cell_xmin, ymin + 3000.0 * iy AS cell_ymin,
  xmin + 3000.0 * (ix + 1) AS cell_xmax, ymin + 3000.0 * (iy + 1) AS cell_ymax,
  xmin + 3000.0 * ix + 1500.0 AS cx, ymin + 3000.0 * iy + 1500.0 AS cy
FROM r, range(0, nx) AS gx(ix), range(0, ny) AS gy(iy)
