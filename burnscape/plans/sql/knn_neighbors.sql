WITH c AS (
  SELECT DISTINCT cell_id, x, y FROM fire_cells
),
pairs AS (
  SELECT a.cell_id, b.cell_id AS neighbor_id, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM c a JOIN c b ON a.cell_id <> b.cell_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY distance, neighbor_id) AS rank FROM pairs
),
kept AS (
  SELECT * FROM ranked WHERE rank <= 8
)
SELECT cell_id, neighbor_id, CAST(rank AS INTEGER) AS rank, distance,
  1.0 / count(*) OVER (PARTITION BY cell_id) AS weight
FROM kept
