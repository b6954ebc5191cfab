WITH lk AS (SELECT value, arg_max(evt_lf, seq) AS evt_lf FROM vegetation_lookup GROUP BY value)
SELECT c.cell_id, c.vegetation_type, lk.evt_lf AS vegetation_type_group
FROM fire_cells c LEFT JOIN lk ON c.vegetation_type = lk.value
