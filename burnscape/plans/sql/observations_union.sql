SELECT 'cells' AS source, cell_id AS id, severity, ppt, tmax, vpdmax, fuel_model, vegetation_type, canopy_cover,
  slope_deg, aspect_deg, elevation_m, treated, fire, x, y FROM fire_cells
UNION ALL
SELECT 'pixels' AS source, pixel_id AS id, severity, ppt, tmax, vpdmax, fuel_model, vegetation_type, canopy_cover,
  slope_deg, aspect_deg, elevation_m, treated, fire, x, y FROM fire_pixels
