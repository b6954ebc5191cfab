SELECT 'elevation_m' AS predictor, regr_slope(severity, elevation_m) AS slope, regr_intercept(severity, elevation_m) AS intercept,
  sqrt(regr_syy(severity, elevation_m) * (1 - regr_r2(severity, elevation_m)) / (regr_count(severity, elevation_m) - 2)) AS residual_se,
  regr_r2(severity, elevation_m) AS r_squared, regr_count(severity, elevation_m) AS n
FROM fire_cells WHERE severity > -2000 AND severity < 2000 AND elevation_m IS NOT NULL
UNION ALL
SELECT 'vpdmax', regr_slope(severity, vpdmax), regr_intercept(severity, vpdmax),
  sqrt(regr_syy(severity, vpdmax) * (1 - regr_r2(severity, vpdmax)) / (regr_count(severity, vpdmax) - 2)),
  regr_r2(severity, vpdmax), regr_count(severity, vpdmax)
FROM fire_cells WHERE severity > -2000 AND severity < 2000 AND vpdmax IS NOT NULL
