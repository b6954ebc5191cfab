WITH b AS (SELECT fire, CAST(ceil(severity / 25.0 - 0.5) AS BIGINT) AS bin FROM fire_cells),
n AS (SELECT fire, count(*) AS nf FROM fire_cells GROUP BY fire)
SELECT b.fire, b.bin, b.bin * 25.0 AS center, count(*) AS count, count(*)::DOUBLE / (max(n.nf) * 25.0) AS density
FROM b JOIN n USING (fire) GROUP BY b.fire, b.bin
