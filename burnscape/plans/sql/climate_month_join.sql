WITH f AS (
  SELECT raster_id, fire, string_split(regexp_replace(regexp_replace(path, '^.*/', ''), '_rdnbr\.tif$', ''), '_') AS parts
  FROM raster_catalog WHERE layer = 'severity'
),
m AS (
  SELECT raster_id, fire,
    CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[len(parts) - 1], '[0-9]{8}') THEN left(parts[len(parts) - 1], 6) END AS fire_month
  FROM f
)
SELECT m.raster_id, m.fire, m.fire_month,
  (SELECT min(c.raster_id) FROM raster_catalog c WHERE c.layer = 'ppt' AND c.yyyymm = m.fire_month) AS ppt_raster,
  (SELECT min(c.raster_id) FROM raster_catalog c WHERE c.layer = 'tmax' AND c.yyyymm = m.fire_month) AS tmax_raster,
  (SELECT min(c.raster_id) FROM raster_catalog c WHERE c.layer = 'vpdmax' AND c.yyyymm = m.fire_month) AS vpdmax_raster
FROM m
