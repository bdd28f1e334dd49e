SELECT *
FROM {{valued_buildings}} JOIN {{building_runs}} USING (as_of)
WHERE asset_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY as_of, asset_id)
