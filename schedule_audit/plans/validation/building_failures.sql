WITH b AS (
    SELECT *,
        inspected_on > DATE '2008-01-01' AS recent,
        building_value IS NULL OR building_value <> 0 AS valued,
        building_name IS NULL OR lower(building_name) NOT LIKE '%land improvement%' AS structure,
        row_number() OVER (PARTITION BY as_of, asset_id ORDER BY row_id) AS occurrence
    FROM {{cleaned_buildings}}
), failures (row_id, rule_no, error_type) AS (
    SELECT row_id, 1, 'Property-Scope of Service' FROM b WHERE scope IS NULL
    UNION ALL SELECT row_id, 2, 'Property-Year Built' FROM b
        WHERE year_built < 1846 OR year_built > year(as_of)
    UNION ALL SELECT row_id, 3, 'Property-Alarm Error' FROM b
        WHERE inspected_on IS NOT NULL AND structure
            AND (entry_alarm || manual_fire_alarm || auto_fire_alarm || sprinkler) IS NULL
    UNION ALL SELECT row_id, 4, 'Property-Protection Class Error' FROM b
        WHERE protection_class < 1 OR protection_class > 10
    UNION ALL SELECT row_id, 5, 'ISOClass Error' FROM b
        WHERE recent AND valued AND structure AND iso_class IS NULL
    UNION ALL SELECT row_id, 6,
        'Alarm Error, Error,WallType Error,Heating Error, Cooling Error, RoofMaterial Error, or RoofPitch Error'
        FROM b WHERE recent AND structure
            AND (wall_type || heating || cooling || roof_material || roof_pitch) IS NULL
    UNION ALL SELECT row_id, 7, 'Property-BuildingAddress1' FROM b WHERE address1 IS NULL
    UNION ALL SELECT row_id, 8, 'Property-BuildingCity' FROM b WHERE city IS NULL
    UNION ALL SELECT row_id, 9, 'Property-BuildingState' FROM b WHERE state IS NULL OR state <> 'TX'
    UNION ALL SELECT row_id, 10, 'Property-BuildingZip' FROM b
        WHERE zip IS NULL OR NOT regexp_matches(zip, '^7[0-9]{4}')
    UNION ALL SELECT row_id, 11, 'Property-Latitude Null Error' FROM b
        WHERE recent AND valued AND latitude IS NULL
    UNION ALL SELECT row_id, 12, 'Property-Latitude Out of Bounds Error' FROM b
        WHERE regexp_matches(latitude, 'N (23|(2[0124]|3[7-9]|[14-9]).)')
    UNION ALL SELECT row_id, 13, 'Property-Longitude Null Error' FROM b
        WHERE recent AND valued AND longitude IS NULL
    UNION ALL SELECT row_id, 14, 'Property-Longitude Out of Bounds Error' FROM b
        WHERE regexp_matches(longitude, 'W (0[0-8]|09[0-2]|10[7-9]|1[1-9]|[2-9]).')
    UNION ALL SELECT row_id, 15, 'Property-Asset ID Duplicate' FROM b
        WHERE asset_id IS NULL OR occurrence > 1
)
SELECT row_id, rule_no, b.* EXCLUDE (row_id, recent, valued, structure, occurrence), error_type
FROM failures JOIN b USING (row_id)
