SELECT fire, quantile_cont(severity, 0.5) AS median_severity, count(*) AS n FROM fire_cells GROUP BY fire
