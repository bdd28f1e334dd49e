SELECT line, row_id,
    regexp_replace(COLUMNS(['member_id', 'site_id', 'building_id', 'vin']),
        '[="\t-\r\x{85}\pZ]', '', 'g')
FROM (
    SELECT 'property' AS line, row_id, member_id, site_id, building_id, NULL AS vin
    FROM building_rows
    UNION ALL
    SELECT 'auto', row_id, member_id, site_id, NULL, vin FROM vehicle_rows
)
