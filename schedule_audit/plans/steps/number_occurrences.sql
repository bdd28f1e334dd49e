SELECT *, row_number() OVER (PARTITION BY line, as_of, id ORDER BY row_id) AS occurrence
FROM (
    SELECT 'property' AS line, row_id, as_of, asset_id AS id FROM building_rows
    UNION ALL
    SELECT 'auto', row_id, as_of, vehicle_id FROM vehicle_rows
)
