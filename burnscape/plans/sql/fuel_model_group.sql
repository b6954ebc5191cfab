SELECT cell_id, fuel_model, CASE WHEN fuel_model IN (91, 92, 93, 98, 99) THEN 'Non-Burnable' WHEN fuel_model BETWEEN 101 AND 109 THEN 'Grass' WHEN fuel_model BETWEEN 121 AND 124 THEN 'Grass-Shrub' WHEN fuel_model BETWEEN 141 AND 149 THEN 'Shrub' WHEN fuel_model BETWEEN 161 AND 165 THEN 'Timber-Understory' WHEN fuel_model BETWEEN 181 AND 189 THEN 'Timber Litter' WHEN fuel_model BETWEEN 201 AND 204 THEN 'Slash-Blowdown' ELSE 'Other' END AS fuel_model_group FROM fire_cells
