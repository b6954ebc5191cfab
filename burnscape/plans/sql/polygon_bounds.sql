SELECT feature_id, project_id, CAST(len(rings) AS INTEGER) AS n_rings, CAST(len(flatten(rings)) AS INTEGER) AS n_vertices,
  list_min(list_transform(flatten(rings), lambda p: p.x)) AS xmin, list_min(list_transform(flatten(rings), lambda p: p.y)) AS ymin,
  list_max(list_transform(flatten(rings), lambda p: p.x)) AS xmax, list_max(list_transform(flatten(rings), lambda p: p.y)) AS ymax
FROM treatment_polygons
