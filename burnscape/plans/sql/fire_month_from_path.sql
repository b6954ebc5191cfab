WITH f AS (
  SELECT raster_id, fire, string_split(regexp_replace(regexp_replace(path, '^.*/', ''), '_rdnbr\.tif$', ''), '_') AS parts
  FROM raster_catalog WHERE layer = 'severity'
),
d AS (
  SELECT raster_id, fire,
    (list_filter(parts, lambda p: starts_with(p, 'ca')))[1] AS ca,
    CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS pre,
    parts[len(parts)] AS post
  FROM f
)
SELECT raster_id, fire,
  CASE WHEN regexp_full_match(right(ca, 8), '[0-9]{8}') AND length(ca) >= 8 THEN left(right(ca, 8), 6) END AS ignition_month,
  CASE WHEN regexp_full_match(pre, '[0-9]{8}') THEN left(pre, 6) END AS prefire_month,
  CASE WHEN regexp_full_match(post, '[0-9]{8}') THEN left(post, 6) END AS postfire_month,
  CASE WHEN regexp_full_match(pre, '[0-9]{8}') THEN left(pre, 6) END AS fire_month
FROM d
