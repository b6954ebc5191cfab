SELECT raster_id, layer, crs, x0 AS xmin, y0 - height * pixel_h AS ymin, x0 + width * pixel_w AS xmax, y0 AS ymax
FROM raster_catalog
UNION ALL
SELECT NULL AS raster_id, 'severity_envelope' AS layer, min(crs) AS crs, min(x0), min(y0 - height * pixel_h), max(x0 + width * pixel_w), max(y0)
FROM raster_catalog WHERE layer = 'severity'
