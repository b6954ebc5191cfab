SELECT fire, avg(x) AS x, avg(y) AS y, count(*) AS n FROM fire_cells GROUP BY fire
