SELECT 'property' AS line, row_id, rule_no, as_of, member_id, error_type FROM {{building_failures}}
UNION ALL
SELECT 'auto', row_id, rule_no, as_of, member_id, error_type FROM {{vehicle_errors}}
