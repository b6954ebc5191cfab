SELECT cell_id,
  CASE WHEN severity = -9999 OR isnan(severity) OR isinf(severity) THEN NULL ELSE severity END AS severity,
  CASE WHEN ppt = -9999 OR isnan(ppt) OR isinf(ppt) THEN NULL ELSE ppt END AS ppt,
  CASE WHEN tmax = -9999 OR isnan(tmax) OR isinf(tmax) THEN NULL ELSE tmax END AS tmax,
  CASE WHEN vpdmax = -9999 OR isnan(vpdmax) OR isinf(vpdmax) THEN NULL ELSE vpdmax END AS vpdmax,
  CASE WHEN fuel_model = -9999 THEN NULL ELSE fuel_model END AS fuel_model,
  CASE WHEN vegetation_type = -9999 THEN NULL ELSE vegetation_type END AS vegetation_type,
  CASE WHEN canopy_cover = -9999 THEN NULL ELSE canopy_cover END AS canopy_cover,
  CASE WHEN slope_deg = -9999 THEN NULL ELSE slope_deg END AS slope_deg,
  CASE WHEN aspect_deg = -9999 THEN NULL ELSE aspect_deg END AS aspect_deg,
  CASE WHEN elevation_m = -9999 THEN NULL ELSE elevation_m END AS elevation_m,
  CASE WHEN treated = -9999 THEN NULL ELSE treated END AS treated,
  fire,
  CASE WHEN x = -9999 OR isnan(x) OR isinf(x) THEN NULL ELSE x END AS x,
  CASE WHEN y = -9999 OR isnan(y) OR isinf(y) THEN NULL ELSE y END AS y
FROM fire_cells
