WITH b AS {{cleaned_buildings}}
SELECT row_id, 'use_missing' AS rule_name, as_of FROM b WHERE occupancy IS NULL OR site_name IS NULL
UNION ALL SELECT row_id, 'flood_zone_missing', as_of FROM b
    WHERE flood_zone IS NULL AND building_value > 1000000
UNION ALL SELECT row_id, 'value_range', as_of FROM b
    WHERE building_value <> 0 AND (building_value < 1000 OR building_value > 100000000)
UNION ALL SELECT row_id, 'not_occupied', as_of FROM b WHERE vacant IS NULL OR vacant <> 'N'
UNION ALL SELECT row_id, 'zip_shape', as_of FROM b
    WHERE NOT regexp_full_match(zip, '\d{5}(-\d{4})?')
UNION ALL SELECT row_id, 'hail_noted', as_of FROM b WHERE contains(remarks, 'hail')
UNION ALL SELECT row_id, 'place_repeated', as_of FROM b
    WHERE (member_id || site_id || building_id) IS NOT NULL
    QUALIFY row_id > min(row_id) OVER (PARTITION BY as_of, member_id, site_id, building_id)
