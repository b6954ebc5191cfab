WITH lk AS (
  SELECT value, arg_max(evt_lf, seq) AS evt_lf FROM vegetation_lookup GROUP BY value
),
base AS (
  SELECT o.*, CASE WHEN fuel_model IN (91, 92, 93, 98, 99) THEN 'Non-Burnable' WHEN fuel_model BETWEEN 101 AND 109 THEN 'Grass' WHEN fuel_model BETWEEN 121 AND 124 THEN 'Grass-Shrub' WHEN fuel_model BETWEEN 141 AND 149 THEN 'Shrub' WHEN fuel_model BETWEEN 161 AND 165 THEN 'Timber-Understory' WHEN fuel_model BETWEEN 181 AND 189 THEN 'Timber Litter' WHEN fuel_model BETWEEN 201 AND 204 THEN 'Slash-Blowdown' ELSE 'Other' END AS fuel_model_group, lk.evt_lf AS vegetation_type_group
  FROM fire_cells o LEFT JOIN lk ON o.vegetation_type = lk.value
),
bounds AS (
  SELECT fire, quantile_cont(severity, 0.01) AS lo, quantile_cont(severity, 0.99) AS hi FROM base GROUP BY fire
),
trimmed AS (
  SELECT base.*,
    CASE WHEN severity <= -100 THEN 'Increased_Vegetation' WHEN severity <= 100 THEN 'Low_Severity'
         WHEN severity <= 270 THEN 'Moderate_Severity' ELSE 'High Severity' END AS severity_class
  FROM base JOIN bounds USING (fire)
  WHERE base.severity > bounds.lo AND base.severity < bounds.hi
),
prepared AS (
  SELECT cell_id, severity, ppt, tmax, vpdmax, fuel_model, vegetation_type, canopy_cover, slope_deg, aspect_deg, elevation_m, treated, fire, x, y, fuel_model_group, vegetation_type_group, severity_class,
    CASE WHEN severity > 100 THEN 1 ELSE 0 END AS severity_binary
  FROM trimmed
  WHERE cell_id IS NOT NULL AND severity IS NOT NULL AND ppt IS NOT NULL AND tmax IS NOT NULL AND vpdmax IS NOT NULL AND fuel_model IS NOT NULL AND vegetation_type IS NOT NULL AND canopy_cover IS NOT NULL AND slope_deg IS NOT NULL AND aspect_deg IS NOT NULL AND elevation_m IS NOT NULL AND treated IS NOT NULL AND fire IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND fuel_model_group IS NOT NULL AND vegetation_type_group IS NOT NULL
)
, q AS (
  SELECT fire, count(*) AS n, quantile_cont(severity, 0.25) AS q1, quantile_cont(severity, 0.5) AS median,
         quantile_cont(severity, 0.75) AS q3
  FROM prepared GROUP BY fire
)
SELECT q.fire, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN p.severity >= q.q1 - 1.5 * (q.q3 - q.q1) THEN p.severity END) AS lower_whisker,
  max(CASE WHEN p.severity <= q.q3 + 1.5 * (q.q3 - q.q1) THEN p.severity END) AS upper_whisker,
  sum(CASE WHEN p.severity < q.q1 - 1.5 * (q.q3 - q.q1) OR p.severity > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END)::BIGINT AS n_outliers
FROM prepared p JOIN q USING (fire)
GROUP BY q.fire, q.n, q.q1, q.median, q.q3
