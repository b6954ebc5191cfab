SELECT fire, canopy_cover, count(*) AS n FROM fire_cells GROUP BY fire, canopy_cover
