SELECT 'property' AS line, row_id, as_of, member_id FROM {{cleaned_buildings}}
UNION ALL
SELECT 'auto', row_id, as_of, member_id FROM {{cleaned_vehicles}}
